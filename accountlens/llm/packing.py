"""Packing of tokenised examples into training sequences under several limits at once.

A sequence has three limits: tokens, segments (pieces of examples) and tokens that bear loss. The next
piece for a sequence is the one whose demand, as shares of the limits, has the greatest dot product with
the room left. If no waiting piece fits, one is cut to fill the sequence; where cuts aren't allowed, the
sequence ends. Each task packs its own rows as they stream by, holding a bounded pool of pieces.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.llm.shingles import one_by_one
from accountlens.llm.storage import read_table
from accountlens.llm.vocabulary import vocabulary

END = 1


@dataclass(frozen=True)
class Limits:
    """Of one sequence. ``cut`` lets examples be split between sequences."""

    tokens: int = 2048
    segments: int = 512
    loss: int = 2048
    cut: bool = True


class Packer:
    """A pool of waiting pieces, and the sequences built from them.

    An example is a number of tokens of which the first ``quiet`` ones bear no loss.
    """

    def __init__(self, limits: Limits) -> None:
        self.limits = limits
        #: Even pieces of one token can fill a sequence.
        self.pool = max(1024, min(limits.segments, limits.tokens))
        self.examples: list = []
        self.start, self.end, self.quiet = (np.zeros(self.pool + 1, dtype=np.int64) for _ in range(3))
        self.waiting = self.sequence = 0

    def add(self, example: object, tokens: int, quiet: int = 0) -> Iterator[list]:
        if not self.limits.cut and (tokens > self.limits.tokens or tokens - quiet > self.limits.loss):
            raise ValueError(f"an example of {tokens} tokens doesn't fit in a sequence and may not be cut")
        at = len(self.examples)
        self.examples.append(example)
        self.start[at], self.end[at], self.quiet[at] = 0, tokens, quiet
        self.waiting += tokens
        while len(self.examples) >= self.pool or self.waiting >= 64 * self.limits.tokens:
            yield self._sequence(self.limits.tokens)

    def close(self) -> Iterator[list]:
        """The rest; where cuts are allowed, the last sequences are as long as powers of two and need no padding."""
        while self.examples:
            most = self.limits.tokens
            yield self._sequence(min(most, 1 << (self.waiting.bit_length() - 1)) if self.limits.cut else most)

    def _sequence(self, capacity: int) -> list[tuple]:
        """Pieces (example, start, end, sequence, offset) of the next sequence."""
        most, pieces = self.limits, []
        room = np.array([capacity, most.segments, most.loss])
        while self.examples and room[0] > 0 and room[1] > 0:
            n = len(self.examples)
            start, end = self.start[:n], self.end[:n]
            size = end - start
            loss = end - np.maximum(start, np.minimum(self.quiet[:n], end))
            fits = (size <= room[0]) & (loss <= room[2])
            longest = int(np.argmax(size))
            if most.cut and (not fits.any() or size[longest] > room[0] and (not pieces or room[1] == 1)):
                quiet = max(int(self.quiet[longest] - start[longest]), 0)
                chosen, length = longest, int(min(size[longest], room[0], quiet + room[2]))
            elif fits.any():
                demand = size * (room[0] / most.tokens**2) + room[1] / most.segments**2 + loss * (room[2] / most.loss**2)
                chosen = int(np.argmax(np.where(fits, demand, -1.0)))
                length = int(size[chosen])
            else:
                break
            if length <= 0:
                break
            lo = int(start[chosen])
            pieces.append((self.examples[chosen], lo, lo + length, self.sequence, int(capacity - room[0])))
            room -= [length, 1, max(0, lo + length - max(lo, int(self.quiet[chosen])))]
            self.waiting -= length
            self.start[chosen] += length
            if self.start[chosen] == self.end[chosen]:
                last = self.examples.pop()
                if chosen < n - 1:
                    self.examples[chosen] = last
                    for column in (self.start, self.end, self.quiet):
                        column[chosen] = column[n - 1]
        self.sequence += 1
        return pieces


PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def pack_texts(docs: DataFrame, limits: Limits = Limits(), folder: str | None = None) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text and, if it has one, prompt) into training sequences.

    One row per piece: which tokens of the document (``start``, ``length``) lie where (``sequence_id``,
    ``offset``), with their ids as little-endian 32-bit integers. A document's tokens are those of its
    prompt, which bear no loss, then those of its text, then an end token; null texts have only that
    token. Each row is packed, repeated ones too. ``folder`` holds the vocabulary on every machine and
    defaults to TOKENIZER_DIR.
    """
    prompted = "prompt" in docs.columns

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary(folder).ids
        packer, first = Packer(limits), TaskContext.get().partitionId() << 32
        rows: list[tuple] = []

        def batch_of() -> pa.RecordBatch:
            made = [
                (doc, lo, hi - lo, len(ids), first + sequence, offset, ids[lo:hi].tobytes())
                for (doc, ids), lo, hi, sequence, offset in rows
            ]
            rows.clear()
            kinds = [pa.int64()] * 6 + [pa.binary()]
            names = [c.split()[0] for c in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*made, strict=True), kinds)], names)

        for batch in one_by_one(batches):
            for i in range(batch.num_rows):
                quiet = encode(batch["prompt"][i].as_py() or "") if prompted else []
                ids = array("I", [*quiet, *encode(batch["text"][i].as_py() or ""), END])
                for pieces in packer.add((batch["doc_id"][i].as_py(), ids), len(ids), len(quiet)):
                    rows += pieces
                if len(rows) >= 4096:
                    yield batch_of()
        for pieces in packer.close():
            rows += pieces
        if rows:
            yield batch_of()

    return docs.select("doc_id", "text", *["prompt"] * prompted).mapInArrow(packed, PIECES)


def sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document into sequences of 2048 tokens; a checksum stands for each piece's token ids."""
    pieces = pack_texts(read_table(spark, tables_dir, "documents"), Limits(segments=2048))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
