"""Catalog views over Parquet directories that expose stored tables to SQL users and dashboards."""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def create_or_replace_view(
    spark: SparkSession,
    view_name: str,
    schema: StructType,
    description: str,
    base_path: str,
    subdirs: Sequence[str],
    constant_columns: Mapping[str, str],
) -> None:
    """Create or replace the view `<namespace>.<name>` over `subdirs` of `base_path`.

    `constant_columns` maps column names to literals that override any values in the files.
    """
    namespace, name = map(_quote_identifier, view_name.rsplit(".", 1))
    column_definitions = ", ".join(
        f"{field.name} COMMENT {_quote_literal(field.metadata.get('comment', ''))}"
        for field in schema
    )
    column_exprs = {column: column if subdirs else "NULL" for column in schema.names}
    column_exprs |= {
        column: _quote_literal(value) for column, value in constant_columns.items()
    }
    select_list = ", ".join(
        f"CAST({column_exprs[field.name]} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    path_glob = _quote_identifier(f"{base_path}/{{{','.join(subdirs)}}}")
    source_clause = (
        f"FROM parquet.{path_glob} WITH ('basePath' = {_quote_literal(base_path)})"
        if subdirs
        else "WHERE false"
    )
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {namespace}.{name} ({column_definitions})"
        f" COMMENT {_quote_literal(description)} AS SELECT {select_list} {source_clause}"
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
