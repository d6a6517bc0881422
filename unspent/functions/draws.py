"""Deterministic hash-based sampling.

`rand` depends on how rows are partitioned. These functions hash a key instead, so results are
reproducible across reruns, task retries and file layouts.
"""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, shiftrightunsigned, when, xxhash64

# P(X <= k) for X ~ Poisson(1) and k = 0, 1, 2, ...; the probability above 12 is negligible.
POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


def uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform value in [0, 1), determined by the seed and key columns."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 11) / float(2**53)


def choice(num_choices: int, seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform integer in [0, `num_choices`)."""
    return floor(uniform(seed, *key_cols) * num_choices).cast("int")


def poisson_count(uniform_draw: Column) -> Column:
    """Convert a row's `uniform` draw to its Poisson(1) count in a bootstrap resample."""
    count = when(uniform_draw < POISSON_CDF[0], 0)
    for k, cumulative_prob in enumerate(POISSON_CDF[1:], start=1):
        count = count.when(uniform_draw < cumulative_prob, k)
    return count.otherwise(len(POISSON_CDF))
