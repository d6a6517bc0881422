"""Test that backtests and forecasts do not depend on the default dates."""

from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_tables_equal
from unspent.queries import catalog
from unspent.session import run_concurrently
from unspent.settings import AS_OF, BACKTEST_DAY, BACKTEST_SNAPSHOTS
from unspent.sources.raw import Tables

YEAR = timedelta(days=365)
SINGLE_SNAPSHOT_ARGS = {"as_of": BACKTEST_DAY + YEAR}
MULTI_SNAPSHOT_ARGS = {"days": [day + YEAR for day in BACKTEST_SNAPSHOTS]}
QUERIES = {
    "backtest_scorecard": SINGLE_SNAPSHOT_ARGS,
    "estimator_comparison": SINGLE_SNAPSHOT_ARGS,
    "learned_breakage_forecast": SINGLE_SNAPSHOT_ARGS,
    "rolling_backtest_pooled": MULTI_SNAPSHOT_ARGS,
    "point_in_time_backtest": MULTI_SNAPSHOT_ARGS,
}


@pytest.fixture(scope="module")
def a_year_later(odd_source, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("later")
    for name in Tables._fields:
        table = pq.read_table(f"{odd_source}/raw_{name}.parquet")
        shifted = [
            pc.add(c, YEAR) if pa.types.is_timestamp(c.type) else c
            for c in table.columns
        ]
        pq.write_table(
            pa.table(shifted, schema=table.schema), output_dir / f"raw_{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_scores_are_unchanged_by_one_year_shift(spark, odd_source, a_year_later, name):
    def compute_scores(source, **date_args):
        df = catalog()[name](spark, source, **date_args)
        return df.drop("as_of_date", "backtest_as_of_date").toArrow()

    baseline, shifted = run_concurrently(
        spark,
        lambda: compute_scores(odd_source),
        lambda: compute_scores(a_year_later, **QUERIES[name], dataset_end=AS_OF + YEAR),
    )
    assert baseline.num_rows
    assert_tables_equal(shifted, baseline)
    with pytest.raises(ValueError, match="dataset_end"):
        compute_scores(a_year_later, **QUERIES[name])
