"""Following landed tables in micro-batches, with results that are reported once.

A job keeps its own small tables in a state folder, split by micro-batch. A batch that is run again after
a failure replaces only what it wrote itself. Results carry the batch too, and ``unreported`` leaves out
what an earlier batch has reported, so neither a restart nor a row that lands twice reports it again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from accountlens.sources.tables import table_exists

#: The batch of what is only decided once the input has ended: it comes after the batch before it.
CLOSING = 1


class State:
    """The tables of one job's state folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def read(self, name: str, schema: str) -> DataFrame:
        """The rows of all batches so far, with their ``step``; no rows before the first."""
        whole = StructType.fromDDL(f"{schema}, step bigint")
        if not table_exists(self.spark, self.path(name)):
            return self.spark.createDataFrame([], whole)
        return self.spark.read.schema(whole).parquet(self.path(name))

    def write(self, name: str, rows: DataFrame, step: int, split_by: tuple[str, ...] = ()) -> None:
        """Replace what ``step`` wrote to the table."""
        stepped = rows.withColumn("step", F.lit(step).cast("bigint"))
        stepped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("step", *split_by).parquet(self.path(name))

    def report(self, name: str, schema: str, rows: DataFrame, key: list[str], step: int) -> None:
        """Add ``rows`` to the results, but for those that an earlier step has reported."""
        earlier = self.read(name, schema).where(F.col("step") < step).select(*key)
        self.write(name, rows.join(earlier, key, "left_anti"), step)


def follow(stream: DataFrame, state: State, step: Callable[[DataFrame, int], None], close: Callable[[int], None]) -> None:
    """Run ``step`` for each batch of what has landed, and then ``close`` once, as the input has ended.

    Both get the number of their step; numbers grow, and a repeated batch has the same one again.
    """
    steps = state.path("steps")

    def run(batch: DataFrame, batch_id: int) -> None:
        step(batch, 2 * batch_id)
        batch.sparkSession.createDataFrame([(2 * batch_id,)], "number bigint").write.mode("append").parquet(steps)

    query = stream.writeStream.foreachBatch(run).option("checkpointLocation", state.path("checkpoint")).trigger(availableNow=True).start()
    query.awaitTermination()
    if table_exists(state.spark, steps):
        close(state.spark.read.schema("number bigint").parquet(steps).agg(F.max("number")).first()[0] + CLOSING)
