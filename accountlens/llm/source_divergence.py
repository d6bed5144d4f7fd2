"""How far the words of each source of a language are from those of its other sources and of the language.

A source's terms have shares p, those it is compared with q, and (p - q)^2 / q summed over the vocabulary is the
distance. A vocabulary has many terms but few different counts, above all 0, 1 and 2. So terms with the same
counts in every source are put next to each other, and each source's column of counts is stored as runs. To
compare two sources, the ends of their runs are merged, and each stretch adds its value times its length.

Shares are whole numbers (billionths) with one occurrence added to every term, and all sums are exact.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accountlens.llm.shingles import one_by_one
from accountlens.llm.storage import read_table, stored
from accountlens.operators.numbering import number_rows

#: In UTF-8: letters of the Latin alphabet and everything outside ASCII.
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LEAST_DOCUMENTS = 3
SCALE = 1_000_000_000
TOP_TERMS = 200

#: Counters held by one task, rows of the reordered vocabulary, and sources compared with all others in one group.
HELD_TERMS = 400_000
ROWS = 1 << 16
SOURCES = 64


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences of each term and documents that hold it, per language and source; a task may give a term twice."""
    names = ["lang", "source", "term", "occurrences", "documents"]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = defaultdict(lambda: (Counter(), Counter()))
        size = 0

        def held() -> Iterator[pa.RecordBatch]:
            for (lang, source), (occurrences, documents) in groups.items():
                n = len(occurrences)
                yield pa.RecordBatch.from_arrays([
                    pa.repeat(lang, n), pa.repeat(source, n), pa.array(occurrences, pa.string(), size=n), pa.array(occurrences.values(), pa.int64(), size=n),
                    pa.array(map(documents.__getitem__, occurrences), pa.int64(), size=n),
                ], names)
            groups.clear()

        for batch in one_by_one(batches):
            for lang, source, text in zip(*(batch[c] for c in ("lang", "source", "text")), strict=True):
                terms = TERM.findall(text.as_py().encode().lower())
                occurrences, documents = groups[lang.as_py(), source.as_py()]
                size -= len(occurrences)
                occurrences.update(terms)
                documents.update(set(terms))
                size += len(occurrences)
                if size > HELD_TERMS:
                    yield from held()
                    size = 0
        yield from held()

    return docs.select("lang", "source", "text").mapInArrow(counted, "lang string, source string, term string, occurrences bigint, documents bigint")


def vocabulary_counts(docs: DataFrame) -> DataFrame:
    """Terms that enough documents of a language hold: ``counts`` by source, in order, and their ``total``."""
    # Dealt out by term once, so that neither aggregation moves rows again.
    per_source = count_terms(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("occurrences").alias("n"), F.sum("documents").alias("documents")
    )
    return per_source.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("n").alias("total"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts")
    ).where(F.col("documents") >= LEAST_DOCUMENTS).drop("documents")


def source_totals(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Every source of every language: its occurrences of kept terms (``n``), those of the language, and its vocabulary's size."""
    known = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    held = terms.select("lang", F.explode("counts").alias("x")).groupBy("lang", "x.source").agg(F.sum("x.n").alias("n"))
    languages = terms.groupBy("lang").agg(F.sum("total").alias("lang_n"), F.count(F.lit(1)).alias("terms"))
    found = docs.select("lang", "source").distinct().join(held, ["lang", "source"], "left").join(languages, "lang", "left")
    return found.select("lang", "source", *map(known, ("n", "lang_n", "terms")))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """In billionths, exact for any counts."""
    wide = (count + 1).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", wide, (total + terms).cast("decimal(20,0)")) + 1


def distinctive_terms(terms: DataFrame, totals: DataFrame, most: int = TOP_TERMS) -> DataFrame:
    """The ``most`` terms of each source that it uses more than its language does, by their part of the distance."""
    held = terms.select("lang", "term", "total", F.explode("counts").alias("x")).select("lang", "term", "total", "x.source", F.col("x.n").alias("count"))
    shares = held.join(totals, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"),
        _share(F.col("count"), F.col("n"), F.col("terms")).alias("p"), _share(F.col("total"), F.col("lang_n"), F.col("terms")).alias("q"),
    )
    return _ranked(shares.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))).where(F.col("rank") <= most)


class Runs(NamedTuple):
    """A source's column over the reordered vocabulary: where each run of equal counts ends, and its share."""

    ends: np.ndarray
    shares: np.ndarray


def _runs(counts: np.ndarray, places: np.ndarray, total: int) -> Runs:
    """``places`` are the ends of the rows, each of which stands for one or more terms."""
    last = np.flatnonzero(np.append(counts[1:] != counts[:-1], True)[: len(counts)])
    wide = counts[last].astype(object if total > 1 << 32 else np.int64)
    return Runs(places[last], ((wide + 1) * SCALE // total + 1).astype(np.int64))


def distance(a: Runs, b: Runs) -> int:
    """(p - q)^2 / q, rounded down for each term, summed over all terms."""
    ends = np.union1d(a.ends, b.ends)
    p, q = (x.shares[np.searchsorted(x.ends, ends)] for x in (a, b))
    return int(np.sum((p - q) ** 2 // q * np.diff(ends, prepend=0)))


def _distances(key: tuple[pa.Scalar, ...], rows: pa.Table, sources: pa.Table) -> pa.Table:
    """From one part of the sources to all sources of the language, over one stretch of the vocabulary."""
    lang, _, part = (x.as_py() for x in key)
    sources, rows = sources.sort_by("source").combine_chunks(), rows.sort_by("place").combine_chunks()
    names = sources["source"].to_pylist()
    places = np.cumsum(rows["same"].to_numpy())
    columns = []
    if len(rows):
        counts = rows["counts"].chunk(0)
        row = np.repeat(np.arange(len(rows)), np.diff(counts.offsets.to_numpy()))
        source = np.searchsorted(np.array(names, object), np.array(counts.flatten().field("source").to_pylist(), object))
        n = counts.flatten().field("n").to_numpy()
        order = np.argsort(source, kind="stable")
        cuts = np.searchsorted(source[order], np.arange(len(names) + 1))
        for i, total in enumerate((sources["n"].to_numpy() + sources["terms"].to_numpy()).tolist()):
            column, mine = np.zeros(len(rows), np.int64), order[cuts[i] : cuts[i + 1]]
            column[row[mine]] = n[mine]
            columns.append(_runs(column, places, total))
    found = [
        (lang, names[i], names[j], distance(columns[i], columns[j]) if columns else 0)
        for i in range(part * SOURCES, min((part + 1) * SOURCES, len(names))) for j in range(len(names)) if i != j
    ]
    kinds = {"lang": pa.string(), "source": pa.string(), "item": pa.string(), "value": pa.int64()}
    return pa.table({name: pa.array([x[at] for x in found], kind) for at, (name, kind) in enumerate(kinds.items())})


def source_distances(terms: DataFrame, totals: DataFrame) -> DataFrame:
    """From each source to every other source of its language, over the whole vocabulary."""
    alike = terms.groupBy("lang", "counts").agg(F.count(F.lit(1)).alias("same"))
    placed = number_rows(alike, ["lang"], [F.col("counts")], name="place").withColumn("stretch", F.expr(f"(place - 1) div {ROWS}"))
    stretches = placed.groupBy("lang").agg(F.max("stretch").alias("last"))
    sizes = totals.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"))
    parts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"(sources - 1) div {SOURCES}"))).alias("part")
    rows = placed.join(sizes, "lang").select("lang", "stretch", "place", "same", "counts", parts)
    others = totals.join(stretches, "lang", "left").join(sizes, "lang").select(
        "lang", "source", "n", "terms", "sources", F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("last", F.lit(0)))).alias("stretch")
    ).select("lang", "stretch", "source", "n", "terms", parts)
    key = ["lang", "stretch", "part"]
    found = rows.groupBy(*key).cogroup(others.groupBy(*key)).applyInArrow(_distances, "lang string, source string, item string, value bigint")
    return _ranked(found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def _ranked(found: DataFrame) -> DataFrame:
    by_value = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return found.withColumn("rank", F.row_number().over(by_value))


def audit_sources(docs: DataFrame) -> DataFrame:
    """Per language and source of ``docs`` (text, lang, source): its distance to each other source of the
    language (part ``pair``), and the terms that set it apart from the language (part ``term``).

    Nulls count as empty strings, and each row counts, repeated ones too. Sources without any term take part.
    Other columns of ``docs`` are not read.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    terms = stored(vocabulary_counts(docs), "vocabulary-counts")
    totals = stored(source_totals(docs, terms), "source-totals")
    parts = {"pair": source_distances(terms, totals), "term": distinctive_terms(terms, totals)}
    pair, term = (x.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, x in parts.items())
    return pair.union(term)


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit_sources(read_table(spark, tables_dir, "documents"))
