"""Tests for how lake writes partition rows across tasks. All rows are synthetic."""

from pyspark.sql.functions import col, lit, spark_partition_id, when

from skyledger import schemas
from skyledger.maintenance.repair import replay_into_lake
from skyledger.sources.messages import decode_valid_records
from skyledger.stores import layouts
from tests.building import column, make_df, hour, message, records


def test_partitions_are_balanced_without_sampling_or_splitting_small_cities(
    spark, capsys
):
    num_rows, row_id = 400_000, col("id")
    city = when(row_id % 4 == 0, "hot").when(
        row_id % 4 > 1, (row_id % 1001).cast("string")
    )
    df = spark.range(num_rows).withColumns(
        {"city": city, "domain": lit("d"), "event_time": row_id, "metric": row_id}
    )
    repartitioned_df = layouts.LAKE.shared_out(df, row_count=10 * layouts.MAX_TASK_ROWS)
    repartitioned_df.explain()
    assert (
        "rangepartitioning" not in capsys.readouterr().out
        and repartitioned_df.columns == df.columns
    )
    with_task_df = repartitioned_df.withColumn("task", spark_partition_id())
    partition_sizes = column(with_task_df.groupBy("task").count(), "count")
    assert (
        sum(partition_sizes) == num_rows
        and len(partition_sizes) >= 10
        and max(partition_sizes) < 1.3 * num_rows / 10
    )
    assert (
        with_task_df.where("city != 'hot'").select("city", "task").distinct().count()
        == 1001
    )


def test_replay_appends_only_missing_hourly_and_sub_hourly_readings(spark, warehouse):
    lake = warehouse.lake("air_quality_raw")
    existing = range(0, 130, 2)
    missing = [0.5, *range(1, 130, 2), 192]
    lake.append(records(spark, [{"event_time": hour(n)} for n in existing] * 2))
    messages = [
        message(offset, event_time=hour(n), value=n)
        for offset, n in enumerate([*existing, *missing])
    ]
    assert (
        column(
            replay_into_lake(
                lake, decode_valid_records(make_df(spark, schemas.MESSAGE, messages))
            ),
            "value",
        )
        == missing
    )
