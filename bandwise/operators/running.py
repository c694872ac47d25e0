"""Running totals over a global order, without sorting all rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandwise.sources.sinks import write_table


def with_running_totals(rows: DataFrame, order: list[Column], value: str, scratch: str) -> DataFrame:
    """``rows`` with ``position`` (from 1 in ``order``), ``running`` (the sum of ``value`` up to
    and including the row) and ``total`` (the sum over all rows).

    Rows are split into ranges of the order and stored at ``scratch`` with the number of their
    range, so that a lost task cannot draw other borders.  Each range is then ordered by itself
    and starts from the sums of the ranges before it; only those sums, one row per range,
    are ordered as a whole.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split = write_table(rows.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()),
                        scratch)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = split.groupBy("_range").agg(F.count("*").alias("_rows"), F.sum(value).alias("_sum"))
    starts = sums.select(
        "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum_before"),
        F.sum("_sum").over(Window.partitionBy()).alias("total"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return split.join(F.broadcast(starts), "_range").select(
        *rows.columns, (F.col("_rows_before") + F.row_number().over(
            Window.partitionBy("_range").orderBy(*order))).alias("position"),
        (F.col("_sum_before") + F.sum(value).over(within)).alias("running"), "total")
