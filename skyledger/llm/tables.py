"""Helpers for reading corpus tables and adding columns to DataFrames with caller-defined schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from skyledger.functions.expressions import with_columns_evaluated_once
from skyledger.operators import joins
from skyledger.operators.joins import SizedDataFrame


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read ``<base_path>/<name>.parquet``, a file or directory on any filesystem Spark supports."""
    return spark.read.parquet(f"{str(base_path).rstrip('/')}/{name}.parquet")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten an expensive struct into columns, evaluating it once per row. Columns of the same name are replaced."""
    struct_col = unique_column_name(df, "fields")
    struct_df = with_columns_evaluated_once(df, **{struct_col: struct})
    fields = struct_df.schema[struct_col].dataType.fieldNames()
    return struct_df.withColumns(
        {field: col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def join_decisions(
    df: DataFrame, join_key: Column, decisions: SizedDataFrame
) -> tuple[DataFrame, str]:
    """Left-join decisions onto ``df``; return the result and the name of the decision column (null if unmatched).

    ``decisions`` has two columns: a unique key and the decision. ``df`` is shuffled only if ``decisions`` is
    too large to broadcast.
    """
    key_col = unique_column_name(df, "key")
    decision_col = unique_column_name(df, "decision")
    decisions_df = decisions.rows.toDF(key_col, decision_col)
    if decisions.size <= joins.BROADCAST_BYTES:
        decisions_df = broadcast(decisions_df)
    return (
        df.join(decisions_df, join_key == col(key_col), "left").drop(key_col),
        decision_col,
    )
