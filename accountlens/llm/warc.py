"""Web archives: writing pages as WARC records, and reading archives back in any number of tasks.

A reader that starts inside an archive can't tell a record from a payload that quotes one. So each
stretch between two record marks (``WARC/1.0`` and a line end) is only a candidate, for which a task
gives its offset and that of its successor, by the stated length. The chain of successors from the start
of the file tells the real records. Neighbours that follow each other form one run, and pointers are
jumped between runs only, so an archive without quoted marks needs no jump at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accountlens.config import scratch_location
from accountlens.llm.storage import read_table, stored

MARK = "WARC/1.0\r\n"
BREAK = "\r\n\r\n"
#: Shorter payloads aren't worth a reference.
LEAST_REVISIT = 100


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to compressed archives in ``path``.

    The payload is the html in UTF-8, empty for null. Of pages with the same payload of at least
    LEAST_REVISIT bytes only that with the smallest page_id is stored, as a response; the others are
    revisits that name it. A row that repeats that page_id is a response too.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), F.octet_length(payload).alias("bytes"), F.sha2(payload.cast("binary"), 256).alias("digest"))
    firsts = (
        pages.where(F.col("bytes") >= LEAST_REVISIT).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    )
    pages = pages.join(firsts.select("digest", "first"), "digest", "left")
    again = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    urn = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    head = F.concat(
        F.lit(MARK),
        field("WARC-Type", F.when(again, "revisit").otherwise("response")),
        field("WARC-Record-ID", urn(F.col("page_id"))),
        field("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        field("X-Payload-Length", F.col("bytes").cast("string")),
        F.when(again, field("WARC-Refers-To", urn(F.col("first")))).otherwise(""),
        F.lit("Content-Length: "), F.when(again, 0).otherwise(F.col("bytes")).cast("string"), F.lit(BREAK),
    )
    # The writer's separator is the blank line that closes a record.
    record = F.concat(head, F.when(again, "").otherwise(F.col("html")))
    pages.select(record.alias("value")).write.option("lineSep", BREAK).option("compression", "gzip").text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The stretches after each mark of every archive, in order, with the text before the first one as ``turn`` 0."""
    read = spark.read.option("lineSep", MARK).option("recursiveFileLookup", "true").text(path)
    return read.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("turn"), "value",
    )


def _starts(pieces: DataFrame) -> DataFrame:
    """``start``: the offset of the mark before each piece. A file's first piece has none, and a negative start."""
    before = Window.partitionBy("file").orderBy("block", "turn").rowsBetween(Window.unboundedPreceding, -1)
    length = len(MARK)
    return pieces.withColumn("start", F.coalesce(F.sum(F.col("size") + length).over(before), F.lit(0)) - length)


def _chained(candidates: DataFrame) -> DataFrame:
    """The candidates on the chain of successors from the start of their file."""
    order = Window.partitionBy("file").orderBy("start")
    broken = ~F.lag("next").over(order).eqNullSafe(F.col("start"))
    runs = candidates.withColumn("new", broken.cast("int")).withColumn("run", F.sum("new").over(order)).drop("new")
    runs = stored(runs, "records")
    last = runs.groupBy("file", "run").agg(F.max_by("next", "start").alias("next"))
    jumps = last.join(runs.select("file", F.col("start").alias("next"), F.col("run").alias("to")), ["file", "next"]).select("file", "run", "to", "next")
    reached = runs.where("start = 0").select("file", "run").distinct()
    hops, count = jumps.select("file", "run", "to"), 0
    while (now := reached.count()) != count and not hops.isEmpty():
        count = now
        reached = stored(reached.union(reached.join(hops, ["file", "run"]).select("file", F.col("to").alias("run"))).distinct(), "reached")
        then = hops.select("file", F.col("run").alias("to"), F.col("to").alias("end"))
        hops = stored(hops.join(then, ["file", "to"]).select("file", "run", F.col("end").alias("to")), "hops")
    # A run is entered where its predecessor on the chain points, which may be past its first candidates.
    entered = jumps.join(reached, ["file", "run"]).select("file", F.col("to").alias("run"), F.col("next").alias("entry"))
    entered = entered.union(reached.join(runs.where("start = 0"), ["file", "run"]).select("file", "run", F.lit(0).cast("bigint").alias("entry")))
    return runs.join(entered.groupBy("file", "run").agg(F.min("entry").alias("entry")), ["file", "run"]).where("start >= entry").drop("run", "entry")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in ``path``: file, offset, headers, and length and digest of the payload.

    A revisit has no payload of its own and gives the length and digest its headers state. What follows
    a record whose length is missing or runs past the file can't be reached and is left out.
    """
    header = lambda name, kind=r"[^\r]*": F.regexp_extract("head", rf"(?:^|\r\n){name}: *({kind})", 1)
    at = F.locate(BREAK, F.col("value"))
    pieces = _pieces(spark, path).withColumn("size", F.octet_length("value")).withColumn("head", F.when(at > 0, F.substring(F.col("value"), F.lit(1), at - 1)))
    body = F.substring(F.col("value"), at + len(BREAK), F.length("value"))
    own = F.substring(body, F.lit(1), F.length(body) - len(BREAK))
    stated = F.expr("try_cast(stated as bigint)")
    pieces = (
        pieces.withColumn("stated", header("Content-Length", r"\d+")).withColumn("stated", stated)
        .withColumn("head_size", F.octet_length("head") + len(BREAK))
        .withColumn("whole", F.coalesce(F.col("size") == F.col("head_size") + F.col("stated") + len(BREAK), F.lit(False)))
        .withColumn("digest", F.when(F.col("whole"), F.sha2(own.cast("binary"), 256)))
    )
    candidates = _starts(pieces.drop("value")).where("start >= 0").select(
        "file", "start", (F.col("start") + len(MARK) + F.col("head_size") + F.col("stated") + len(BREAK)).alias("next"),
        "head", "head_size", "stated", "whole", "digest",
    )
    records = stored(_chained(candidates), "chained")
    split = records.where("not whole and next is not null").select("file", F.col("start").alias("record"), "next", "head_size", "stated")
    if not split.isEmpty():
        # Payloads that quote a mark lie in several pieces, which are put together again.
        texts = _starts(_pieces(spark, path).join(split.select("file").distinct(), "file", "left_semi").withColumn("size", F.octet_length("value")))
        owner = F.last("record", True).over(Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, 0))
        real = records.select("file", "start", F.col("start").alias("record"))
        parts = texts.where("start >= 0").join(real, ["file", "start"], "left").withColumn("record", owner)
        joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "value"))), lambda x: x["value"]), MARK).cast("binary")
        rebuilt = parts.join(split, ["file", "record"]).groupBy("file", "record", "head_size", "stated").agg(joined.alias("all")).select(
            "file", F.col("record").alias("start"), F.expr("sha2(substring(all, head_size + 1, cast(stated as int)), 256)").alias("rebuilt")
        )
        records = records.join(rebuilt, ["file", "start"], "left").withColumn("digest", F.coalesce("digest", "rebuilt"))
    revisit = header("WARC-Type") == "revisit"
    return records.select(
        "file", F.col("start").alias("offset"), header("WARC-Type").alias("record_type"), header("WARC-Record-ID").alias("record_id"),
        header("WARC-Target-URI").alias("url"), F.when(revisit, header("WARC-Refers-To")).alias("refers_to"),
        F.when(revisit, header("X-Payload-Length").try_cast("bigint")).otherwise(F.col("stated")).alias("payload_bytes"),
        F.when(revisit, header("WARC-Payload-Digest", "sha256:[0-9a-f]*").substr(8, 64)).otherwise(F.col("digest")).alias("payload_digest"),
    )


def page_archives(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write all pages to archives, read these back, and list what each page's record holds."""
    path = path or scratch_location(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    page = lambda name: F.regexp_extract(name, r"<urn:page:(-?\d+)>", 1).try_cast("bigint")
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
