"""Working copies of input tables, for jobs that modify a store."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from skyledger import schemas
from skyledger.operators.readings import union_with_label, with_event_month
from skyledger.session import run_concurrently
from skyledger.sources.dataset import Dataset
from skyledger.sources.feeds import AIR_QUALITY, BUILT_IN_FEEDS, TABLE_SUFFIX, Feed
from skyledger.stores.table import Table
from skyledger.stores.warehouse import Warehouse


def copy_analytic_tables(
    data: Dataset, warehouse: Warehouse, feeds: Iterable[Feed] = BUILT_IN_FEEDS.values()
) -> dict[str, Table]:
    """Copy the feeds' analytic tables, partitioned by month, and return the copies keyed by table name."""
    tables = {
        feed.name + TABLE_SUFFIX: warehouse.analytic(feed.topic) for feed in feeds
    }

    def copy_table(name: str) -> None:
        df = with_event_month(data.table(name, schemas.ANALYTIC))
        tables[name].append(df, row_count=df.count())

    run_concurrently(data.spark, [partial(copy_table, name) for name in tables])
    return tables


def copy_lake(warehouse: Warehouse, *batches: DataFrame) -> Table:
    """Populate the air-quality lake by appending each batch in order."""
    lake = warehouse.lake(AIR_QUALITY.topic)
    for batch_df in batches:
        lake.append(batch_df, row_count=batch_df.count())
    return lake


def count_rows_per_month(tables: Mapping[str, Table], count_col: str) -> DataFrame:
    """Return the row count per table and month in a column named by ``count_col``."""
    df = union_with_label(
        {table_name: table.read() for table_name, table in tables.items()}
    )
    return df.groupBy("table_name", "event_month").agg(count("*").alias(count_col))
