"""Near-duplicate vectors: spherical k-means cells, and exact cosines within each cell.

Each vector is at home in the cell of its nearest centroid and visits cells whose centroids are almost as
near, so a pair on either side of a border is still compared. For unit vectors v and w at home with the
centroids c and d, the two gaps v(c - d) and w(d - c) add up to (v - w)(c - d), at most |v - w| |c - d|. So one
of the two is at most half of that, and that vector visits the other's cell: no linked pair is missed. Cells
are compared in blocks of bounded size. Equal vectors of one label are compared once and counted as often as they occur.

The centroids come from a sample of at most SAMPLE vectors; every vector is assigned and compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.llm.components import connected_components
from accountlens.llm.storage import read_table, stored

COSINE = 0.93
SAMPLE = 20_000
#: Vectors per centroid, and per side of a comparison.
CELL = 4096
BLOCK = 2048


def finite(vector: Column) -> Column:
    """Whether a vector and all of its components are there and finite; an empty one isn't."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(good & (F.size(vector) > 0), F.lit(False))


def _unit(rows: pa.ChunkedArray, width: int) -> np.ndarray:
    """Unit vectors, cut or filled with zeros to one width."""
    out = np.zeros((len(rows), width))
    for i, x in enumerate(rows):
        x = np.asarray(x.values, dtype=np.float64)[:width]
        out[i, : len(x)] = x
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-300)


def spherical_kmeans(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    centres = vectors[np.linspace(0, len(vectors) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        total = np.zeros_like(centres)
        np.add.at(total, nearest, vectors)
        size = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(size > 1e-12, total / np.maximum(size, 1e-12), centres)
    return centres


def _place(centres: np.ndarray, cosine: float):
    # Linked vectors are at most this far apart; a little more covers rounding.
    apart = np.sqrt(max(2 - 2 * cosine, 0)) + 1e-6
    gaps = apart / 2 * np.linalg.norm(centres[:, None] - centres[None], axis=2) + 1e-9

    def placed(batches):
        for batch in batches:
            like = _unit(batch["embedding"], centres.shape[1]) @ centres.T
            home = np.argmax(like, axis=1)
            best = like[np.arange(len(home)), home]
            cells = pa.array([np.flatnonzero(x >= b - gaps[h]).astype(np.int32) for x, b, h in zip(like, best, home)], pa.list_(pa.int32()))
            columns = [batch[c] for c in ("key", "label", "embedding", "copies")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(home.astype(np.int32)), cells], ["key", "label", "embedding", "copies", "home", "cells"])

    return placed


def _compare(cosine: float):
    def compared(key: tuple, rows: pa.Table) -> pa.Table:
        """Of one pair of blocks of a cell: links of each vector, and the smallest key it reaches here."""
        rows = rows.sort_by("key")
        cell, width = key[0].as_py(), key[2].as_py()
        name, home, side, copies = (rows[c].to_numpy() for c in ("key", "home", "side", "copies"))
        vectors, cells = _unit(rows["embedding"], width), rows["cells"].combine_chunks()
        visits = np.repeat(np.arange(len(name)), cells.value_lengths().to_numpy()) << 32 | cells.flatten().to_numpy()
        left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
        r, c = np.nonzero(vectors[left] @ vectors[right].T >= cosine)
        a, b = left[r], right[c]
        once = (a < b) if (side == 2).all() else a != b
        a, b = a[once], b[once]
        # Two visitors meet in a cell of their own. If each visits the other's home, the lower home counts.
        own, other = np.where(home[a] == cell, a, b), np.where(home[a] == cell, b, a)
        keep = (home[own] == cell) & ((home[other] >= cell) | ~np.isin(own << 32 | home[other].astype(np.int64), visits))
        a, b = a[keep], b[keep]
        links = np.bincount(a, copies[b], len(name)) + np.bincount(b, copies[a], len(name))
        label = np.arange(len(name))
        while True:
            before = label.copy()
            np.minimum.at(label, a, before[b])
            np.minimum.at(label, b, label[a])
            label = label[label]
            if (label == before).all():
                break
        hit = np.flatnonzero(links)
        return pa.table({"a": name[hit], "b": name[label[hit]], "links": links[hit].astype(np.int64)})

    return compared


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id``, ``kept`` for each row of ``vectors`` (vec_id, embedding, label).

    Vectors of one label link when their cosine is at least ``cosine``. ``component_id`` is the smallest
    vec_id that links reach, and ``kept`` marks the one that represents its group. A vector without label,
    with a missing or non-finite component, or of length zero links with nothing; nor do vectors of
    different widths. Repeated rows are vectors of their own that link with each other.
    """
    spark = vectors.sparkSession
    usable = finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    rows = vectors.select("vec_id", "embedding", "label", F.when(usable, F.xxhash64("label", "embedding")).alias("key"))
    classes = stored(
        rows.where("key is not null and vec_id is not null").groupBy("key").agg(
            F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"),
            F.first("label").alias("label"), F.first("embedding").alias("embedding"),
        ),
        "vectors",
    )
    count = classes.count()
    sample = classes.orderBy(F.xxhash64("key")).limit(SAMPLE).select("embedding").toArrow()
    if count:
        width = max(len(x) for x in sample["embedding"])
        k = min(math.ceil(count / CELL), max(1, len(sample) // 16))
        centres = spherical_kmeans(_unit(sample["embedding"], width), k)
    else:
        centres = np.zeros((1, 1))
    kinds = "key bigint, label {}, embedding {}, copies bigint, home int, cells array<int>".format(
        *(vectors.schema[c].dataType.simpleString() for c in ("label", "embedding"))
    )
    placed = classes.select("key", "label", "embedding", "copies").mapInArrow(_place(centres, cosine), kinds)
    placed = stored(placed.withColumn("width", F.size("embedding")), "cells")
    inside = placed.select("*", F.explode("cells").alias("cell"))
    sizes = inside.groupBy("cell", "label", "width").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    pairs = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.struct(
        F.least("own", o).alias("i"), F.greatest("own", o).alias("j"),
        F.when(F.col("own") == o, 2).when(F.col("own") < o, 0).otherwise(1).alias("side"),
    )))
    units = inside.join(sizes, ["cell", "label", "width"]).withColumn("own", own).select("*", pairs.alias("p")).select(
        "cell", "label", "width", "key", "embedding", "copies", "home", "cells", "p.i", "p.j", "p.side"
    )
    links = stored(
        units.groupBy("cell", "label", "width", "i", "j").applyInArrow(_compare(cosine), "a bigint, b bigint, links bigint"), "links"
    )
    linked = connected_components(links, "groups").join(classes.select("key", "vec_id"), F.col("node") == F.col("key"))
    least = linked.groupBy("component").agg(F.min("vec_id").alias("least"))
    found = (
        classes.select("key", "vec_id", "copies")
        .join(links.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links")), "key", "left")
        .join(linked.join(least, "component").select("key", "least"), "key", "left")
        .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("least", "vec_id").alias("least"))
    )
    return rows.select("vec_id", "key").join(found, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("least", "vec_id").alias("component_id"),
        (F.coalesce("least", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the vectors of each label that are at least 0.93 alike, and mark one of each group to keep."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
