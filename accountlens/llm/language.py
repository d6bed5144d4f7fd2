"""Language identification by the nearest centroid.

A text becomes a unit vector of TF-IDF weights over hashed byte n-grams of its letters. Each language
has several centroids, found by clustering a sample of its labelled texts, and a text gets the language
of the centroid with the greatest cosine. A text far from every centroid, by the standards of texts of
its length, is rejected.

The document frequencies come from all labelled texts. Only the clustering uses a sample, of about
``sample`` texts for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType

from accountlens.llm.shingles import one_by_one, string_buffers, text_chunks
from accountlens.llm.storage import read_table

BINS = 8192
GRAMS = (2, 3, 4)
SAMPLE = 1000
CENTROIDS = 4
UNDETERMINED = "und"
#: Texts are judged by others of about their length: bounds of the number of n-grams.
LENGTHS = (32, 128, 512, 2048)
#: A text is rejected at less than this share of the similarity that all but 1 % of such texts reach.
MARGIN = 0.6

#: Bytes that are no ASCII letters count as one space; bytes of other scripts stay.
_FOLD = np.full(256, 32, dtype=np.uint32)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    languages: list[str]
    owner: np.ndarray
    centroids: np.ndarray
    idf: np.ndarray
    floor: np.ndarray


def _counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """N-gram counts of each text, in BINS columns."""
    n, start = len(offsets) - 1, int(offsets[0])
    text = _FOLD[data[start : int(offsets[-1])]]
    # Upper-case Latin letters with marks are two bytes; their lower case is 32 further in the second.
    text[1:][(text[:-1] == 0xC3) & (text[1:] < 0x9F)] += 32
    owner = np.repeat(np.arange(n), np.diff(offsets))
    total = np.zeros(n * BINS, dtype=np.int64)
    for size in GRAMS:
        length = len(text) - size + 1
        if length <= 0:
            continue
        value = np.full(length, size, dtype=np.uint32)
        for j in range(size):
            value = (value ^ text[j : j + length]) * np.uint32(0x01000193)
        value ^= value >> np.uint32(15)
        inside = (owner[:length] == owner[size - 1 :]) & ((text[:length] != 32) | (text[1 : length + 1] != 32))
        total += np.bincount(owner[:length][inside] * BINS + value[inside] % BINS, minlength=n * BINS)
    return total.reshape(n, BINS)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    made = np.log1p(counts.astype(np.float32)) * idf
    return made / np.maximum(np.linalg.norm(made, axis=1, keepdims=True), 1e-12)


def _chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    offsets, data = string_buffers(texts)
    for lo, hi in text_chunks(offsets):
        for at in range(lo, hi, 256):
            to = min(at + 256, hi)
            yield at, to, _counts(data, offsets[at : to + 1])


def _length(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(LENGTHS, counts.sum(axis=1), side="right")


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's texts each bin occurs; one row a task."""
    seen, texts = np.zeros(BINS, dtype=np.int64), 0
    for batch in one_by_one(batches):
        for lo, hi, counts in _chunks(batch["text"]):
            seen += (counts > 0).sum(axis=0)
            texts += hi - lo
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BINS + 1)), pa.array(np.append(seen, texts))], ["bin", "n"])


def _cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; each first centre is the vector least like the centres before it."""
    centres = [vectors.mean(axis=0)]
    for _ in range(min(k, len(vectors)) - 1):
        centres.append(vectors[np.argmin(np.max(vectors @ np.stack(centres).T, axis=1))])
    found = np.stack(centres)
    for _ in range(rounds):
        found /= np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)
        nearest = np.argmax(vectors @ found.T, axis=1)
        found = np.stack([vectors[nearest == i].mean(axis=0) if (nearest == i).any() else found[i] for i in range(len(found))])
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)


def _fit_one(idf: np.ndarray, k: int):
    def fitted(key: tuple, rows: pa.Table) -> pa.Table:
        """Centroids of one language's sample, each with the language's floors of similarity."""
        parts = [(_vectors(c, idf), _length(c)) for _, _, c in _chunks(rows["text"].combine_chunks())]
        vectors, length = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        centres = _cluster(vectors, k)
        best = np.max(vectors @ centres.T, axis=1)
        known = {i: MARGIN * float(np.quantile(best[length == i], 0.01)) for i in range(len(LENGTHS) + 1) if (length == i).sum() >= 20}
        # A length of which there are few texts is judged by the nearest one; longer texts are closer, so the shorter counts.
        floor = [known[min(known, key=lambda x: (abs(x - i), x))] if known else 0.0 for i in range(len(LENGTHS) + 1)]
        return pa.table({
            "lang": [key[0].as_py()] * len(centres),
            "centre": pa.array([c.astype(np.float32).tobytes() for c in centres], pa.binary()),
            "floor": pa.array([floor] * len(centres), pa.list_(pa.float64())),
        })

    return fitted


def fit_languages(labelled: DataFrame, sample: int = SAMPLE, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang). Rows without language or text teach nothing; a model
    of no rows knows no language.

    The sample takes the rows whose hash falls under a share set by the language's row count, so it
    doesn't depend on order or partitioning.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    frequency = labelled.select("text").mapInArrow(_frequencies, "bin bigint, n bigint").groupBy("bin").agg(F.sum("n").alias("n"))
    seen = dict(frequency.collect())
    texts = seen.get(BINS, 0)
    idf = np.log((1 + texts) / (1 + np.array([seen.get(i, 0) for i in range(BINS)]))).astype(np.float32) + 1
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), "lang").collect()
    if not counts:
        return LanguageModel([], np.zeros(0, np.int64), np.zeros((0, BINS), np.float32), idf, np.zeros((0, len(LENGTHS) + 1)))
    share = F.create_map(*(F.lit(x) for r in counts for x in (r["lang"], min(1.0, sample / r["rows"]))))
    own = F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit(11), "text")).otherwise(F.xxhash64(F.lit(11), "doc_id"))
    place = F.pmod(own, F.lit(1 << 20)) / F.lit(float(1 << 20))
    chosen = labelled.where(place < F.element_at(share, F.col("lang")))
    found = chosen.groupBy("lang").applyInArrow(_fit_one(idf, centroids), "lang string, centre binary, floor array<double>").collect()
    order = {r["lang"]: i for i, r in enumerate(counts)}
    found = sorted(found, key=lambda r: order[r["lang"]])
    languages = list(dict.fromkeys(r["lang"] for r in found))
    return LanguageModel(
        languages=languages,
        owner=np.array([languages.index(r["lang"]) for r in found]),
        centroids=np.stack([np.frombuffer(r["centre"], dtype=np.float32) for r in found]),
        idf=idf,
        floor=np.array([r["floor"] for r in found]),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (greatest cosine, 0 to 1) and ``rejected``.

    A null text, and one without any letter, gives ``und``, score 0 and is rejected. Every other text
    gets the nearest language, the more frequent one on a tie, even if it is rejected. A model that knows no
    language gives ``und`` and score 0, and rejects only texts without letters. Columns of these
    three names are replaced; all others pass through. No row is dropped.
    """
    docs = docs.drop("lang_pred", "score", "rejected")
    names = docs.columns
    lettered = docs.withColumn("rejected", ~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in one_by_one(batches):
            blank = batch.column(len(names)).to_numpy(zero_copy_only=False)
            best, score = np.zeros(len(blank), dtype=np.int64), np.zeros(len(blank))
            far = np.zeros(len(blank), dtype=bool)
            for lo, hi, counts in _chunks(batch.column(names.index("text"))) if model.languages else ():
                like = _vectors(counts, model.idf) @ model.centroids.T
                nearest = np.argmax(like, axis=1)
                best[lo:hi], score[lo:hi] = model.owner[nearest], like[np.arange(hi - lo), nearest]
                far[lo:hi] = score[lo:hi] < model.floor[nearest, _length(counts)]
            language = np.array([*model.languages, UNDETERMINED], dtype=object)[np.where(blank, len(model.languages), best)]
            made = [pa.array(language, pa.string()), pa.array(np.where(blank, 0.0, np.clip(score, 0, 1))), pa.array(blank | far)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], [*names, "lang_pred", "score", "rejected"])

    schema = StructType(list(docs.schema.fields)).add("lang_pred", StringType()).add("score", DoubleType()).add("rejected", BooleanType())
    return lettered.mapInArrow(predict, schema)


def held_out() -> Column:
    """The third of the documents that measures accuracy and is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def language_identification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document, learning from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(~held_out()))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
