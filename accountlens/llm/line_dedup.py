"""Removal of passages that repeat across documents, by aligning overlapping documents line by line.

Documents overlap when they share a rare line, one that few documents hold; each such line pairs all its
holders. A passage of frequent lines only has no rare line to find it by. There, a run of consecutive lines
that is just long enough to be deleted pairs each document with the first that holds it, so the pairs grow
with the lines and not with their square.

Each pair is aligned by patience diff, and the common blocks go from the later document (the one with the
greater doc_id). What is left of it is aligned again until nothing in common remains, so passages that moved
or recur go too. The first holder of a passage never loses it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.llm.shingles import mix, one_by_one
from accountlens.llm.storage import read_table, stored

#: An aligned block must have so many words to be deleted.
BLOCK_WORDS = 25
#: A line is rare when at most so many documents hold it.
RARE = 3

#: Scripts without blanks between words: Chinese and Japanese, and Thai, Lao, Tibetan, Burmese and Khmer.
#: They count by characters, at about a word's length.
_WIDE = r"\u2E80-\u9FFF\uF900-\uFAFF\uFF00-\uFFEF\x{20000}-\x{3FFFF}"
_JOINED = r"\u0E00-\u109F\u1780-\u17FF"
WORD = rf"[{_WIDE}]{{1,2}}|[{_JOINED}]{{1,5}}|[^\s{_WIDE}{_JOINED}]++"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by their first part, in which the second part increases too."""
    tails, ends, before = [], [], [-1] * len(pairs)
    for i, (_, b) in enumerate(pairs):
        at = bisect_left(tails, b)
        before[i] = ends[at - 1] if at else -1
        tails[at : at + 1], ends[at : at + 1] = [b], [i]
    out, i = [], ends[-1] if ends else -1
    while i >= 0:
        out.append(pairs[i])
        i = before[i]
    return out[::-1]


def align(a: list[int], b: list[int]) -> list[tuple[int, int, int]]:
    """Common blocks (start in a, start in b, length) of two lists of line hashes, by patience diff."""
    blocks, work = [], [(0, len(a), 0, len(b))]
    while work:
        alo, ahi, blo, bhi = work.pop()
        lead = 0
        while alo + lead < ahi and blo + lead < bhi and a[alo + lead] == b[blo + lead]:
            lead += 1
        if lead:
            blocks.append((alo, blo, lead))
            alo, blo = alo + lead, blo + lead
        trail = 0
        while ahi - trail > alo and bhi - trail > blo and a[ahi - trail - 1] == b[bhi - trail - 1]:
            trail += 1
        if trail:
            ahi, bhi = ahi - trail, bhi - trail
            blocks.append((ahi, bhi, trail))
        if alo == ahi or blo == bhi:
            continue
        in_a, in_b = Counter(a[alo:ahi]), Counter(b[blo:bhi])
        place = {x: i for i, x in enumerate(b[blo:bhi], blo) if in_b[x] == 1}
        anchors = _increasing([(i, place[x]) for i, x in enumerate(a[alo:ahi], alo) if in_a[x] == 1 and x in place])
        if anchors:
            edges = [(alo, blo), *anchors, (ahi, bhi)]
            # An anchor opens the stretch after it, so its block grows forwards; the next round grows it back.
            work += [(i, k, j, m) for (i, j), (k, m) in zip(edges, edges[1:], strict=False) if i < k and j < m]
    merged: list[tuple[int, int, int]] = []
    for i, j, n in sorted(blocks):
        if merged and merged[-1][0] + merged[-1][2] == i and merged[-1][1] + merged[-1][2] == j:
            merged[-1] = (merged[-1][0], merged[-1][1], merged[-1][2] + n)
        else:
            merged.append((i, j, n))
    return merged


def shortest_runs(lines: np.ndarray, words: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First line, end and hash of the shortest runs of at least ``least`` words from each line and up to each line.

    ``bounds`` says where each document's lines begin, and where the last one's end. A common passage of
    at least ``least`` words is covered by those of its runs that lie inside it.
    """
    total, line = np.concatenate([[0], np.cumsum(words, dtype=np.int64)]), np.arange(len(words))
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    end = np.searchsorted(total, total[:-1] + least)
    first = np.searchsorted(total, total[1:] - least, side="right") - 1
    onward, back = end <= bounds[doc + 1], first >= bounds[doc]
    packed = np.unique(np.concatenate([line[onward] << 32 | end[onward], first[back] << 32 | line[back] + 1]))
    first, end = packed >> 32, packed & 0xFFFFFFFF
    up, down = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(lines), x)])) for x in (_BASE, _BASE_INVERSE))
    value = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(lines.view(np.uint64)) * up[:-1])])
    return first, end, mix((value[end] - value[first]) * down[first] + (end - first).astype(np.uint64)).view(np.int64)


def _keyed(block_words: int):
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The hashes of each document's runs without a rare line."""
        for batch in one_by_one(batches):
            bounds = np.concatenate([[0], np.cumsum(batch["lines"].value_lengths().to_numpy())])
            lines, words, frequent = (batch[c].flatten().to_numpy() for c in ("lines", "words", "frequent"))
            first, end, runs = shortest_runs(lines, words, bounds, block_words)
            rare = np.concatenate([[0], np.cumsum((words > 0) & ~np.isin(lines, frequent))])
            plain = rare[first] == rare[end]
            first, runs = first[plain], runs[plain]
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(first, bounds).astype(np.int32)), pa.array(runs))
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc"], lists], ["row", "doc", "runs"])

    return keyed


def repeated(a: list[int], b: list[int], words: list[int], least: int) -> list[int]:
    """Lines of ``a`` in passages of at least ``least`` words that ``b`` holds too, in any order and number.

    What is aligned are the shortest runs of ``least`` words, each where it first occurs. A line alone may recur
    on both sides and then anchors nothing; and whatever matches here is long enough to go.
    """
    # A line that only b holds has no size here; no run through it can be one of a's.
    size = dict(zip(a, words, strict=True))
    sides = ((a, words), (b, [size.get(x, 0) for x in b]))
    (first, end, own), (_, _, other) = (
        shortest_runs(np.array(x, dtype=np.int64), np.array(n, dtype=np.int64), np.array([0, len(x)]), least) for x, n in sides
    )
    later, earlier, common = list(dict.fromkeys(own.tolist())), list(dict.fromkeys(other.tolist())), set()
    while blocks := align(later, earlier):
        matched = {x for i, _, n in blocks for x in later[i : i + n]}
        common |= matched
        left = set(later).intersection(earlier) - matched
        later, earlier = ([x for x in side if x in left] for side in (later, earlier))
    both, edges = np.isin(own, np.array(list(common), dtype=np.int64)), np.zeros(len(a) + 1, dtype=np.int64)
    np.add.at(edges, first[both], 1)
    np.add.at(edges, end[both], -1)
    return np.flatnonzero(np.cumsum(edges)[:-1] > 0).tolist()


def _aligned(block_words: int):
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in one_by_one(batches):
            columns = (batch[c] for c in ("lines", "lines_earlier", "words"))
            dropped = [repeated(*(x.as_py() for x in pair), block_words) for pair in zip(*columns, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(dropped, pa.list_(pa.int32()))], ["row", "dropped"])

    return aligned


def _words(line: Column) -> Column:
    """Words of a line without outer blanks. Most lines have blanks between words and need only be split."""
    spaced = F.when(line == "", 0).otherwise(F.size(F.split(line, r"\s+")))
    return F.when(line.rlike(f"[{_WIDE}{_JOINED}]"), F.regexp_count(line, F.lit(WORD))).otherwise(spaced)


def _overlapping(lined: DataFrame, block_words: int) -> DataFrame:
    """Pairs of documents (``row`` and the ``earlier`` one's) that may share a passage."""
    worded = F.filter(F.arrays_zip("lines", "words"), lambda x: x["words"] > 0)["lines"]
    held = lined.select("doc", "row", F.explode(F.array_distinct(worded)).alias("line"))
    holders = held.groupBy("line").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    shared = stored(held.join(holders, "line"), "shared-lines")

    groups = shared.where(F.col("holders") <= RARE).groupBy("line").agg(F.collect_list(F.struct("doc", "row")).alias("group"))
    by_line = groups.select("group", F.explode("group").alias("own")).select("own", F.explode("group").alias("earlier"))

    frequent = shared.where(F.col("holders") > RARE).groupBy("row").agg(F.collect_list("line").alias("frequent"))
    kinds = f"row bigint, doc {lined.schema['doc'].dataType.simpleString()}, runs array<bigint>"
    runs = lined.join(frequent, "row").select("row", "doc", "lines", "words", "frequent").mapInArrow(_keyed(block_words), kinds)
    runs = runs.select(F.struct("doc", "row").alias("own"), F.explode(F.array_distinct("runs")).alias("run"))
    first = runs.groupBy("run").agg(F.count(F.lit(1)).alias("holders"), F.min("own").alias("earlier")).where("holders > 1")
    by_run = runs.join(first, "run").select("own", "earlier")

    pairs = by_line.union(by_run).where("earlier.doc < own.doc")
    return pairs.select(F.col("own.row").alias("row"), F.col("earlier.row").alias("earlier")).distinct()


def remove_repeated_passages(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with each passage of at least ``block_words`` words kept only where it first occurs.

    Blank lines have no words. Text in scripts without blanks between words is measured by its characters.
    Adds ``lines_removed``; replaces ``text``. Lines compare without outer blanks. A document whose
    every line goes has the empty text. Null texts and rows with a null doc_id stay as they are. Equal
    rows count as one document, so a repeated row loses nothing to its twin.
    """
    docs = docs.drop("lines_removed").withColumn("__row", F.xxhash64("doc_id", "text"))
    split = F.split("text", "\n", -1)
    lined = docs.where("doc_id is not null and text is not null").select(
        F.col("__row").alias("row"), F.col("doc_id").alias("doc"), F.transform(split, lambda x: F.xxhash64(F.trim(x))).alias("lines"),
        F.transform(split, lambda x: _words(F.trim(x))).alias("words"),
    )
    lined = stored(lined.dropDuplicates(["row"]), "lines")
    both = _overlapping(lined, block_words).join(lined.select("row", "lines", "words"), "row").join(
        lined.select(F.col("row").alias("earlier"), F.col("lines").alias("lines_earlier")), "earlier"
    )
    gone = (
        both.select("row", "lines", "words", "lines_earlier")
        .mapInArrow(_aligned(block_words), "row bigint, dropped array<int>")
        .select("row", F.explode("dropped").alias("i"))
        .groupBy("row")
        .agg(F.collect_set("i").alias("__dropped"))
        .withColumnRenamed("row", "__row")
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("__dropped"))
    joined = F.array_join(F.transform(kept, lambda i: F.get(split, i)), "\n")
    return docs.join(gone, "__row", "left").select(
        *(F.when(F.col("__dropped").isNull(), F.col("text")).otherwise(joined).alias("text") if c == "text" else docs[c]
          for c in docs.columns if c != "__row"),
        F.coalesce(F.size("__dropped"), F.lit(0)).alias("lines_removed"),
    )


def line_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document already holds."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents"))
