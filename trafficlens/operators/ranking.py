"""Ranking and running totals that avoid processing a whole table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, row_number, spark_partition_id

from trafficlens.functions.columns import create_local_df
from trafficlens.workspace import materialize


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows of each group.

    For limits up to 1,000, Spark applies the per-group limit to each input partition
    before the shuffle, so a skewed group costs no more than a small one.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") <= limit).drop("_rank")


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], amount_column: str
) -> DataFrame:
    """Add ``rows_before`` and ``amount_before``: the count and sum of all preceding rows.

    ``order_by`` must uniquely identify a row. The data is range-partitioned, each partition is
    numbered by its own task, and only one count and sum per partition is collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    offsets, row_offset, amount_offset = [], 0, 0
    for range_id, count, total in sorted(
        partitioned.groupBy("_range").agg(F.count("*"), F.sum(amount_column)).collect()
    ):
        offsets.append((range_id, row_offset, amount_offset))
        row_offset += count
        amount_offset += total
    offsets_df = create_local_df(
        df.sparkSession, offsets, "_range int, _rows bigint, _amount bigint"
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(broadcast(offsets_df), "_range").select(
        *df.columns,
        (col("_rows") + row_number().over(running_window) - 1).alias("rows_before"),
        (
            col("_amount")
            + F.sum(amount_column).over(running_window)
            - col(amount_column)
        ).alias("amount_before"),
    )
