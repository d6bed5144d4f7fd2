"""How the tokens of two tokenizers line up in the same texts, and which pairs of tokens belong together.

Both tokenizers cut the same bytes, so every stretch between two neighbouring cuts of either lies in exactly
one token of each: it links the two. Places where both cut divide a text into groups.

Most links join entries with the same bytes. These pairs are known in advance as an array from the first
vocabulary to the second, and are counted in vectors of the vocabulary's length. Only the other pairs are
counted by a shuffle. Each text is then scored by how common its links are in the whole corpus: the counts of
the most frequent pairs go to every task, as a table of fixed size, and rarer pairs are joined. No rare pair can
hold more than a small share of all links, so that join has no hot keys.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from accountlens.llm.shingles import one_by_one, string_buffers, text_chunks
from accountlens.llm.storage import read_table, stored
from accountlens.llm.vocabulary import ByteVocabulary, vocabulary

#: Pairs whose counts every task holds (16 bytes each).
FREQUENT_PAIRS = 1 << 18
#: An id pair as one number: the first id times this, plus the second.
SHIFT = 1 << 32

ALIGNED = (
    "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string,"
    " pairs array<bigint>, links array<int>"
)
SCORED = "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, n_best bigint, count_sum bigint, pairs array<bigint>, links array<int>"


@dataclass
class Tokenizers:
    """Both vocabularies: the bytes of each entry, and for entries of A the entry of B with the same bytes (or -1)."""

    a: ByteVocabulary
    b: SentencePieceProcessor
    bytes_a: pa.Array
    bytes_b: pa.Array
    same: np.ndarray
    texts: pa.Array

    @classmethod
    def load(cls, folder: str) -> Tokenizers:
        a, b = vocabulary(folder), SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

        def piece(i: int) -> bytes:
            if b.is_byte(i):
                return bytes([int(b.id_to_piece(i)[3:5], 16)])
            return b"" if b.is_control(i) or b.is_unknown(i) else b.id_to_piece(i).replace("▁", " ").encode()

        pieces = [piece(i) for i in range(b.get_piece_size())]
        index = {x: i for i, x in reversed(list(enumerate(pieces))) if x}
        ids = max(len(a.entries), len(pieces))
        written = [f"{i}{mark}" for mark in ",|;" for i in range(ids)]
        return cls(
            a, b, pa.array(a.entries, pa.large_binary()), pa.array(pieces, pa.large_binary()),
            np.array([index.get(x, -1) for x in a.entries]), pa.array(written, pa.large_string()),
        )


@functools.cache
def tokenizers(folder: str | None = None) -> Tokenizers:
    return Tokenizers.load(folder or os.environ["TOKENIZER_DIR"])


def _joined(entries: pa.Array, ids: np.ndarray) -> tuple[np.ndarray, memoryview]:
    """The entries of ``ids`` one after another: where each ends, and their bytes."""
    if not len(ids):
        return np.zeros(0, np.int64), memoryview(b"")
    taken = entries.take(pa.array(ids))
    _, offsets, data = taken.buffers()
    return np.frombuffer(offsets, np.int64)[1 : len(ids) + 1], memoryview(data or b"").cast("B")


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids, and where each list ends."""
    ends = np.cumsum([len(x) for x in lists])
    return np.fromiter(chain.from_iterable(lists), np.int64, int(ends[-1])), ends


class Alignment:
    """The links and groups of some texts. Texts that the two tokenizers don't both give back have no tokens."""

    def __init__(self, texts: list[str], tools: Tokenizers) -> None:
        spaced = [f" {x}" for x in texts]
        in_a = [tools.a.plain_ids(x) for x in spaced]
        in_b = tools.b.encode(texts, num_threads=1)
        good = self._given_back(spaced, in_a, tools.bytes_a) & self._given_back(spaced, in_b, tools.bytes_b)
        good &= np.array([len(x) > 0 for x in texts])
        in_a, in_b = ([x if keep else [] for x, keep in zip(lists, good, strict=True)] for lists in (in_a, in_b))
        (a, self.texts_a), (b, self.texts_b) = _flat(in_a), _flat(in_b)
        ends_a, _ = _joined(tools.bytes_a, a)
        ends_b, _ = _joined(tools.bytes_b, b)

        # Each stretch that ends at a cut of either tokenizer links the tokens that hold it.
        ends = np.union1d(ends_a, ends_b)
        first, second = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        self.pairs = a[first] * SHIFT + b[second]
        both = np.intersect1d(ends_a, ends_b, assume_unique=True)
        text_ends = np.append(0, ends_a)[self.texts_a]
        self.texts_links, self.texts_groups = (np.searchsorted(x, text_ends, side="right") for x in (ends, both))
        self.written = self._written(a, b, np.searchsorted(both, ends_a), np.searchsorted(both, ends_b), tools.texts)

    @staticmethod
    def _given_back(spaced: list[str], ids: list[list[int]], entries: pa.Array) -> np.ndarray:
        flat, ends = _flat(ids)
        at, data = _joined(entries, flat)
        to = np.append(0, at)[ends]
        return np.array([data[lo:hi] == x.encode() for x, lo, hi in zip(spaced, np.append(0, to), to)])

    def _written(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, texts: pa.Array) -> list[memoryview]:
        """Per text its groups, ids of A before ids of B: ``1,2|3;4|5;``."""
        size = len(texts) // 3
        last_a, last_b = (np.append(x[1:] != x[:-1], True)[: len(x)] for x in (group_a, group_b))
        marked = np.empty(len(a) + len(b), np.int64)
        marked[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a + size * last_a
        marked[np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")] = b + 2 * size * last_b
        at, data = _joined(texts, marked)
        to = np.append(0, at)[self.texts_a + self.texts_b]
        return [data[lo:hi] for lo, hi in zip(np.append(0, to), to)]


def align(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): tokens, groups, links, and how often it links which pairs."""
    names = [c.split()[0] for c in ALIGNED.split(", ")]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools, row = tokenizers(folder), TaskContext.get().partitionId() << 33
        for batch in one_by_one(batches):
            for lo, hi in text_chunks(string_buffers(batch["text"])[0]):
                found = Alignment([x or "" for x in batch["text"][lo:hi].to_pylist()], tools)
                text = np.repeat(np.arange(hi - lo), np.diff(found.texts_links, prepend=0))
                order = np.lexsort((found.pairs, text))
                pairs, text = found.pairs[order], text[order]
                new = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]) | (text[1:] != text[:-1]))[: len(pairs)])
                offsets = pa.array(np.searchsorted(text[new], np.arange(hi - lo + 1)), pa.int32())
                counted = [np.diff(x, prepend=0) for x in (found.texts_a, found.texts_b, found.texts_groups, found.texts_links)]
                digests = [hashlib.sha256(x[:-1]).hexdigest() if x else "" for x in found.written]
                links = pa.array(np.diff(new, append=len(pairs)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + hi - lo)), batch["doc_id"][lo:hi], *map(pa.array, counted), pa.array(digests),
                    pa.ListArray.from_arrays(offsets, pa.array(pairs[new])), pa.ListArray.from_arrays(offsets, links),
                ], names)
                row += hi - lo

    return docs.select("doc_id", "text").mapInArrow(aligned, ALIGNED)


def pair_counts(aligned: DataFrame, folder: str | None = None) -> DataFrame:
    """Links of the whole corpus per id pair, and whether no pair with the same id of B has more (``best``)."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same = tokenizers(folder).same
        totals = np.zeros(len(same), np.int64)

        def rows(pairs: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(links, pa.int64())], ["pair", "count"])

        for batch in one_by_one(batches):
            pairs, links = (batch[c].flatten().to_numpy() for c in ("pairs", "links"))
            alike = same[pairs // SHIFT] == pairs % SHIFT
            totals += np.bincount(pairs[alike] // SHIFT, links[alike], len(same)).astype(np.int64)
            others, at = np.unique(pairs[~alike], return_inverse=True)
            yield rows(others, np.bincount(at, links[~alike], len(others)).astype(np.int64))
        seen = np.flatnonzero(totals)
        yield rows(seen * SHIFT + same[seen], totals[seen])

    per_pair = aligned.select("pairs", "links").mapInArrow(counted, "pair bigint, count bigint").groupBy("pair").agg(F.sum("count").alias("count"))
    counts = stored(per_pair, "pair-counts").withColumn("b", F.col("pair") % SHIFT)
    # One row per entry of the second vocabulary, so its size is known.
    most = F.broadcast(counts.groupBy("b").agg(F.max("count").alias("most")))
    return counts.join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, counts: DataFrame, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """``aligned`` with ``n_best``, its links that are the best for their id of B, and ``count_sum`` over its links."""
    top = counts.orderBy(F.col("count").desc(), "pair").limit(frequent).toArrow().sort_by("pair")
    # A last entry that equals no pair keeps every search in range.
    known, count, best = (np.append(top[c].to_numpy(), end) for c, end in (("pair", np.iinfo(np.int64).max), ("count", 0), ("best", False)))
    kept = [c.split()[0] for c in SCORED.split(", ")][:7]
    names = [*kept, "n_best", "count_sum", "pairs", "links"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in one_by_one(batches):
            pairs, links = (batch[c].flatten().to_numpy() for c in ("pairs", "links"))
            row = np.repeat(np.arange(batch.num_rows), np.diff(batch["pairs"].offsets.to_numpy()))
            at = np.searchsorted(known, pairs)
            found = known[at] == pairs
            n_best, count_sum = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(n_best, row[found], links[found] * best[at[found]])
            np.add.at(count_sum, row[found], links[found] * count[at[found]])
            offsets = pa.array(np.searchsorted(row[~found], np.arange(batch.num_rows + 1)), pa.int32())
            rest = [pa.ListArray.from_arrays(offsets, pa.array(x[~found])) for x in (pairs, links)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(n_best), pa.array(count_sum), *rest], names)

    done = stored(aligned.mapInArrow(scored, SCORED), "scored-links")
    rare = done.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("x")).select("row", F.col("x.pairs").alias("pair"), "x.links")
    added = rare.join(counts, "pair").groupBy("row").agg(
        F.sum(F.col("links") * F.col("best").cast("bigint")).alias("more_best"), F.sum(F.col("links") * F.col("count")).alias("more_sum")
    )
    total = lambda known, more: (F.col(known) + F.coalesce(more, F.lit(0))).alias(known)
    return done.join(added, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", total("n_best", "more_best"), total("count_sum", "more_sum"), "groups_sha256"
    )


def compare_tokenizers(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Align both tokenizers over ``docs`` (doc_id, text) and score each row's links by the whole corpus.

    Null and empty texts, and those that a tokenizer changes, have no tokens, and all their figures are 0. Each
    row is counted, repeated ones too. ``folder`` holds the vocabularies on every machine and defaults to
    TOKENIZER_DIR. Other columns of ``docs`` are not read.
    """
    aligned = stored(align(docs, folder), "aligned-tokens")
    return score_links(aligned, stored(pair_counts(aligned, folder), "pairs"))


def document_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alignment of every document."""
    return compare_tokenizers(read_table(spark, tables_dir, "documents"))
