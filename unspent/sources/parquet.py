"""Read a Parquet table and validate that every file has the required columns.

Spark infers a directory's schema from one file and reads columns missing from other files as null.
Here a missing column reads as a sentinel instead: a default value at the top of its type's range.
Filtering on the sentinels skips whole files using footer statistics, so one job finds the files
with missing columns without scanning the rest. Spark cannot skip files using timestamp statistics,
so timestamp columns are validated row by row at read time.
"""

from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, raise_error, when
from pyspark.sql.types import DecimalType, StructField, StructType

from unspent.sources.files import Folder

TIMESTAMP_TYPES = ("timestamp", "timestamp_ntz")
SENTINELS = {
    "boolean": "true",
    "byte": 2**7 - 1,
    "short": 2**15 - 1,
    "integer": 2**31 - 1,
    "long": 2**63 - 1,
    "float": 3e38,
    "double": 1e308,
    "string": "\U0010ffff",
    "date": "9999-12-31",
    # Valid SQL timestamps do not go beyond the year 9999.
    **dict.fromkeys(TIMESTAMP_TYPES, "+200000-01-01"),
}


def read_with_required_columns(
    spark: SparkSession, path: str, required_columns: Collection[str]
) -> DataFrame:
    """Read a Parquet file or directory, failing if only some files have a required column.

    `required_columns` must be lowercase. A column that is present may hold any value, even null.
    """
    df = spark.read.parquet(path)
    if Folder(spark, path).is_file():
        return df
    checked_fields = [
        field
        for field in df.schema
        if field.name.lower() in required_columns and _sentinel_sql(field)
    ]
    schema = StructType(
        [
            _with_sentinel_default(field) if field in checked_fields else field
            for field in df.schema
        ]
    )
    sentinel_df = spark.read.schema(schema).parquet(path)
    timestamp_fields = [
        field
        for field in checked_fields
        if field.dataType.typeName() in TIMESTAMP_TYPES
    ]
    if pushdown_fields := [
        field for field in checked_fields if field not in timestamp_fields
    ]:
        _validate_file_schemas(sentinel_df, path, pushdown_fields)

    def build_column(field: StructField) -> Column:
        column = col(f"`{field.name.replace('`', '``')}`")
        if field in timestamp_fields:
            error_message = lit(f"a file of {path} has no column {field.name}")
            column = when(
                column == expr(_sentinel_sql(field)), raise_error(error_message)
            ).otherwise(column)
        return column.alias(field.name, metadata=field.metadata)

    return sentinel_df.select(*map(build_column, df.schema))


def _sentinel_sql(field: StructField) -> str | None:
    """Return the SQL expression for a field's sentinel, or None if its type has no sentinel."""
    data_type = field.dataType
    if isinstance(data_type, DecimalType):
        value = f"{'9' * data_type.precision}e-{data_type.scale}"
    else:
        value = SENTINELS.get(data_type.typeName())
    return value and f"CAST('{value}' AS {data_type.simpleString()})"


def _with_sentinel_default(field: StructField) -> StructField:
    return StructField(
        field.name, field.dataType, metadata={"EXISTS_DEFAULT": _sentinel_sql(field)}
    )


def _validate_file_schemas(
    sentinel_df: DataFrame, path: str, fields: Sequence[StructField]
) -> None:
    """Check the schema of each file that yields a sentinel, since the value could be real data."""
    has_sentinel = " OR ".join(
        f"`{field.name}` = {_sentinel_sql(field)}" for field in fields
    )
    candidate_files = (
        sentinel_df.where(has_sentinel).select("_metadata.file_path").distinct()
    )
    reader = sentinel_df.sparkSession.read.option("basePath", path)
    for (file_path,) in candidate_files.toLocalIterator():
        file_columns = {
            name.lower() for name in reader.parquet(unquote(file_path)).columns
        }
        if missing := [
            field.name for field in fields if field.name.lower() not in file_columns
        ]:
            raise ValueError(f"{unquote(file_path)} has no column {', '.join(missing)}")
