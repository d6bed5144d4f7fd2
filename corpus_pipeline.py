"""From raw documents to packed training sequences, in five stages.

Each stage takes all that its predecessor kept. It is written and read back before the next one starts,
so a lost executor repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.llm.language import fit_languages, held_out, identify_languages
from accountlens.llm.line_dedup import remove_repeated_passages
from accountlens.llm.mixing import mixture
from accountlens.llm.ngram_join import near_duplicates
from accountlens.llm.packing import pack_texts
from accountlens.llm.storage import read_table, stored


#: The columns that stages read. All others only pass through.
READ = ("doc_id", "text", "lang", "source", "n_chars")


def _guarded(docs: DataFrame) -> DataFrame:
    """``docs`` with names that no stage uses for the columns that only pass through."""
    return docs.select(*(F.col(f"`{c}`").alias(c if c in READ else f"__kept_{i}") for i, c in enumerate(docs.columns)))


def _restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their own names."""
    return found.select(*(F.col(c if c in READ else f"__kept_{i}").alias(c) for i, c in enumerate(docs.columns)))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that look like none of the learned languages; ``lang`` becomes the predicted one."""
    found = identify_languages(_guarded(docs), fit_languages(docs.where(~held_out())))
    return _restored(found.where("not rejected").withColumn("lang", F.col("lang_pred")), docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep each long passage only in the first document that holds it; drop documents left without text."""
    left = remove_repeated_passages(_guarded(docs)).where("lines_removed = 0 or trim(text) <> ''")
    return _restored(left.withColumn("n_chars", F.length("text").cast("bigint")), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that with the smallest doc_id.

    Different texts with one doc_id are documents of their own; equal rows are one. Rows with a null doc_id
    all stay.
    """
    named = _guarded(docs).where("doc_id is not null").withColumn("row", F.xxhash64("doc_id", "text"))
    found = near_duplicates(named.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id")
    groups = named.select("row", "doc_id").distinct().join(found.distinct(), "row").groupBy("component_id")
    kept = groups.agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row")
    left = _restored(named.join(kept, "row", "left_semi").dropDuplicates(["row"]), docs)
    return left.union(docs.where("doc_id is null"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring domains, languages and sources to their target weights; a document may come more than once."""
    return _restored(mixture(_guarded(docs)), docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document in sequences of 2048."""
    return pack_texts(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_passages),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
