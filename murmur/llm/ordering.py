"""Running totals in a global order, without bringing any group together in one task.

Rows are cut into many small buckets along the order. A table with one row per bucket
gives the total of everything before each bucket; inside a bucket a window adds up the
rest. A group that holds a third of all rows spreads over its share of the buckets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 5_000


def bucket_count(n_rows: int) -> int:
    return max(1, math.ceil(n_rows / ROWS_PER_BUCKET))


def bucket_totals(df: DataFrame, group: list[str], unit: str, value: Column, buckets: int) -> DataFrame:
    """One row per group and bucket: the total of ``value`` in the group's earlier buckets (``before``)
    and in the whole group (``total``)."""
    cells = df.groupBy(*group, _bucket(unit, buckets).alias("bucket")).agg(F.sum(value).alias("cell"))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    return cells.select(*group, "bucket", F.coalesce(F.sum("cell").over(earlier), F.lit(0)).alias("before"),
                        F.sum("cell").over(whole).alias("total"))


def running_total(df: DataFrame, totals: DataFrame, group: list[str], unit: str, order: list[str],
                  value: Column, buckets: int, name: str) -> DataFrame:
    """Add ``name``, the total of ``value`` up to and including each row, and ``name_total``, its group's total.

    ``unit`` is a column in [0, 1) that never falls along ``order``; ``totals`` comes from
    ``bucket_totals`` over the same rows. Rows that tie in ``order`` come in any order.
    """
    inside = (Window.partitionBy(*group, "bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (df.withColumn("bucket", _bucket(unit, buckets)).join(totals, [*group, "bucket"])
            .withColumn(name, F.col("before") + F.sum(value).over(inside))
            .withColumnRenamed("total", f"{name}_total").drop("bucket", "before"))


def _bucket(unit: str, buckets: int) -> Column:
    return F.least(F.floor(F.col(unit) * buckets), F.lit(buckets - 1)).cast("long")
