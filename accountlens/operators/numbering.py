"""Exact row numbers within groups that may be very large.

``Window.partitionBy(g).orderBy(o)`` sends each group to one task. For groups such as
"all inputs of one run" that grow with the data, that task becomes the job. Here the
rows are range-partitioned on (group, order) instead, so a large group is spread over
many tasks; each task numbers its sorted rows locally, and a per-(task, group) count
table, at most (#partitions + #groups) rows, supplies the offsets. The staged rows are
checkpointed so partition ids and local sequence numbers are fixed before they are
combined, and so a lost executor recomputes from the checkpoint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accountlens.config import checkpoint_root

_PART = "__part"
_SEQ = "__seq"


def number_rows(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    name: str = "row_number",
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``name``: 1, 2, ... within each group in the given order (ties broken arbitrarily,
    so pass a total order for repeatable numbers)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order_cols)
    staged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_SEQ, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = staged.groupBy(_PART, *group_cols).agg(
        F.min(_SEQ).alias("__first"), F.count(F.lit(1)).alias("__rows")
    )
    before = Window.partitionBy(*group_cols).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__before", F.coalesce(F.sum("__rows").over(before), F.lit(0))).select(
        F.col(_PART).alias("__o_part"),
        *[F.col(c).alias(f"__o_{i}") for i, c in enumerate(group_cols)],
        "__first",
        "__before",
    )
    cond = [F.col(_PART) == F.col("__o_part")] + [
        F.col(c).eqNullSafe(F.col(f"__o_{i}")) for i, c in enumerate(group_cols)
    ]
    joined = staged.join(offsets, reduce(lambda a, b: a & b, cond), "inner")
    number = F.col("__before") + F.col(_SEQ) - F.col("__first") + 1
    return joined.select(*[F.col(c) for c in df.columns], number.alias(name))
