"""Small test corpora and DataFrame helpers. All texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id long, text string"

# Names that collide with output or intermediate columns (in either letter case) or need quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "row_no",
        "_salt",
        "Size",
        "kept",
        "key",
        "hash",
        "block",
        "count",
        "root",
    ),
    *(
        "fingerprint",
        "text_hash",
        "target",
        "n_words",
        "ids",
        "shard",
        "score",
        "a.b",
        "`",
    ),
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate random pseudo-words with occasional sentence breaks."""
    rng = random.Random(seed)
    syllables = (
        "ka",
        "lo",
        "mer",
        "sin",
        "tu",
        "vel",
        "an",
        "or",
        "eth",
        "pi",
        "dra",
        "un",
    )
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3)))
        + rng.choice([" "] * 14 + [".\n"])
        for _ in range(num_words)
    ).strip()


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "a a a a",
    "x\n\nx\n \n \nx\r\nx",
    "no\u00a0break\u2003em\x85next\x1cfile\x00nul",
    "Ünï ÄÖÜ 日本語のテキスト 👩‍👩‍👧 ﷽ İstanbul",
    "it's we'll <|endoftext|> 12,345.6 #$%& <b>|</b>  \n\n  end ",
    "z" * 3_000,
    " " * 1_500 + "late",
    generate_text(1, 40_000),
)

# Long texts that differ in a few words, so that their fingerprints differ in a few bits.
NEAR_DUPLICATES = tuple(
    f"{generate_text(2, 2_000)} {generate_text(n, 3)}" for n in range(10)
)


def split_into_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, treating None as empty."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def frame(spark: SparkSession, rows, schema: str = DOCS_SCHEMA) -> DataFrame:
    """Create a DataFrame from tuples, with at most three partitions."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(table, struct).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column with the literal 'mine' for each name in `CONFLICTING_COLUMNS`."""
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def to_sorted_tuples(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic order, preserving duplicates."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
