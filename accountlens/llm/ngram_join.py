"""Near-duplicate documents: an exact self-join on the Jaccard similarity of word n-gram sets.

Candidates come from a partition of the universe of n-grams. Linked sets of similar size differ in
at most d n-grams, d being a fixed share of their size. Cut the hash space into more than d segments,
and at least one segment must hold the same n-grams in both sets. So each set is indexed by the
hashes of its segments. The number of segments depends on a band of set sizes; bands overlap, so that
every linked pair meets in one. In bands of small sets a segment would hold too few n-grams to tell
sets apart. There it is cheaper to take half as many segments and to index, beside each segment, its
one-deletion neighbourhood (the segment without one of its n-grams): this finds segments that differ
in one n-gram, so such a segment counts twice. Empty segments are not indexed. A set left with too
few filled segments is also indexed by each n-gram alone.

Candidates are checked exactly. Sets that differ in too many bits of a parity sketch are ruled out
first; the rest is gathered into clusters of possible links, and all pairs of a cluster are compared
on their real sets, in blocks of bounded size. Segments that very many sets share give no pairs. A set
that relies on such segments joins the others of its kind in one cluster instead.

Sets are named by 64-bit hashes, and n-grams compared by 48-bit ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.llm.components import connected_components
from accountlens.llm.shingles import HASH_BITS, mix, one_by_one, shingle_sets, string_buffers, text_chunks
from accountlens.llm.storage import read_table, stored

WORDS = 5
SIMILARITY_PERCENT = 80
#: Sets sharing a segment: beyond this many, the segment gives a cluster and no pairs.
COMMON = 48
#: Sets per side of a comparison on real sets, and n-grams (8 bytes each).
BLOCK = 1024
BLOCK_GRAMS = 4_000_000
#: Bits of the filter that picks the documents whose sets are needed again.
FILTER_BITS = 24
#: Index entries that a task gathers before it hands them on.
_FLUSH = 1_000_000
_U = np.uint64


class Bands:
    """Overlapping bands of set sizes, and how each is cut into segments."""

    def __init__(self, percent: int, largest: int = 1 << 40) -> None:
        self.share = (100 - percent) / (100 + percent)
        low, high = 1, 4
        self.low, self.high, self.segments, self.deletion = [], [], [], []
        while low <= largest:
            apart = int(2 * high * self.share)
            plain = apart + apart // 12 + (3 if apart else 1)
            deletion = apart > 0 and high < 32
            self.low.append(low)
            self.high.append(high)
            self.deletion.append(deletion)
            self.segments.append((apart + 2) // 2 + (apart > 1) if deletion else plain)
            low, high = math.ceil((high + 1) * percent / 100), max(high * 2, high + 4)
        self.low, self.high = np.array(self.low), np.array(self.high)
        self.percent = percent

    def apart(self, n: np.ndarray, band: int) -> np.ndarray:
        """The most n-grams in which sets of size ``n`` can differ from a linked set of the band."""
        partner = np.minimum(n * 100 // self.percent, self.high[band])
        return ((n + partner) * self.share + 1e-9).astype(np.int64)


def _documents(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple]:
    """Chunks of documents: their rows of the batch, set hashes, n-grams and where each set begins."""
    for batch in one_by_one(batches):
        offsets, data = string_buffers(batch["text"])
        for lo, hi in text_chunks(offsets):
            grams, at = shingle_sets(data, offsets[lo : hi + 1], words)
            total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(grams))])
            size = np.diff(at)
            key = mix(total[at[1:]] - total[at[:-1]] + size.astype(np.uint64))
            yield batch.slice(lo, hi - lo), key, grams, at, size


def _sketches(grams: np.ndarray, size: np.ndarray) -> pa.Array:
    """Parity of the number of n-grams on each of about as many bits as the set has n-grams.

    Sets differ in at least as many n-grams as their sketches do in bits. The number of 64-bit words is a
    power of two, so a sketch folds to half its length by exclusive or of its halves.
    """
    words = 1 << np.ceil(np.log2(np.maximum(size, 64) / 64)).astype(np.int64)
    first = np.concatenate([[0], np.cumsum(words)])
    place = mix(grams + _U(77))
    bit = np.repeat(first[:-1] * 64, size) + (place & np.repeat((words * 64 - 1).astype(np.uint64), size)).astype(np.int64)
    odd = (np.bincount(bit, minlength=int(first[-1]) * 64) & 1).astype(np.uint8)
    packed = np.packbits(odd, bitorder="little").view(np.int64)
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(packed))


def _differing_bits(a: str, b: str) -> str:
    """SQL for the number of bits in which two sketches differ, the longer one folded."""
    half = "zip_with(slice({x}, 1, size({y})), slice({x}, size({y}) + 1, size({y})), (p, q) -> p ^ q)"
    fold = "if(size({x}) > size({y}), " + half + ", {x})"
    sides = fold.format(x=a, y=b), fold.format(x=b, y=a)
    return f"aggregate(zip_with({sides[0]}, {sides[1]}, (p, q) -> bit_count(p ^ q)), 0, (n, x) -> n + x)"


def _segments(grams: np.ndarray, at: np.ndarray, size: np.ndarray, key: np.ndarray, bands: Bands):
    """Index entries (signature, set) of the chunk, and for each document the least weight it has to spare."""
    signatures, sets = [], []
    spare = np.full(len(size), 1 << 30, dtype=np.int64)
    scrambled = mix(grams)
    largest = int(size.max(initial=0))
    for band in range(int(np.searchsorted(bands.low, largest, side="right"))):
        inside = np.flatnonzero((size >= bands.low[band]) & (size <= bands.high[band]))
        if not len(inside):
            continue
        n, m = size[inside], bands.segments[band]
        first = np.cumsum(n) - n
        take = np.repeat(at[inside] - first, n) + np.arange(int(n.sum()))
        owner = np.repeat(np.arange(len(inside)), n)
        part = ((grams[take] >> _U(16)) * _U(m) >> _U(HASH_BITS - 16)).astype(np.int64)
        cell = owner * m + part
        begin = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
        value = scrambled[take]
        total = np.add.reduceat(value, begin)
        count = np.diff(np.concatenate([begin, [len(cell)]]))
        salt = mix(part[begin].astype(np.uint64) + _U(band << 40))
        signatures.append(mix(total + salt))
        sets.append(key[inside][owner[begin]])
        weight = np.ones(len(begin), dtype=np.int64)
        if bands.deletion[band]:
            run = np.repeat(np.arange(len(begin)), count)
            left = count[run] > 1
            signatures.append(mix((total + salt)[run[left]] - value[left]))
            sets.append(key[inside][owner[left]])
            weight += count > 1
        room = np.bincount(owner[begin], weight, len(inside)).astype(np.int64) - bands.apart(n, band) - 1
        spare[inside] = np.minimum(spare[inside], room)
        few = room < 0
        if few.any():
            alone = few[owner]
            signatures.append(mix(value[alone] ^ _U((band + 1) << 52)))
            sets.append(key[inside][owner[alone]])
    joined = (np.concatenate(x) if x else np.zeros(0, dtype=np.uint64) for x in (signatures, sets))
    return *joined, spare


def _describe(words: int, bands: Bands):
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, key, grams, at, size in _documents(batches, words):
            spare = _segments(grams, at, size, key, bands)[2]
            columns = [rows["doc_id"], *(pa.array(c) for c in (key.view(np.int64), size, spare)), _sketches(grams, size)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "n", "spare", "sketch"])

    return described


def _index(words: int, bands: Bands, parts: int):
    """Entries in binary runs, one for each part of the index; a task indexes equal sets once."""

    def pack(entries: list) -> pa.RecordBatch:
        signature, key = (np.concatenate(x) for x in zip(*entries))
        part = (signature % _U(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        runs = np.stack([signature[order], key[order]], axis=1)
        bounds = np.searchsorted(part[order], np.arange(parts + 1))
        full = np.flatnonzero(np.diff(bounds))
        blobs = [runs[bounds[p] : bounds[p + 1]].tobytes() for p in full]
        return pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), pa.array(blobs, pa.binary())], ["part", "run"])

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held, count = set(), [], 0
        for _, key, grams, at, size in _documents(batches, words):
            fresh = np.array([not (k in seen or seen.add(k)) for k in key.tolist()], dtype=bool) & (size > 0)
            signature, sets, _ = _segments(grams, at, np.where(fresh, size, 0), key, bands)
            held.append((signature, sets))
            count += len(signature)
            if count >= _FLUSH:
                yield pack(held)
                held, count = [], 0
        if count:
            yield pack(held)

    return indexed


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one task's parts of the index: pairs of sets that share an entry, and the sets of common entries."""
    runs = [np.frombuffer(x.as_py(), dtype=np.uint64).reshape(-1, 2) for batch in batches for x in batch["run"]]
    if not runs:
        return
    entries = np.concatenate(runs)
    del runs
    order = np.argsort(entries[:, 0], kind="stable")
    signature, key = entries[order, 0], entries[order, 1]
    del entries, order
    near = np.zeros(len(signature), dtype=bool)
    same = signature[1:] == signature[:-1]
    near[1:] |= same
    near[:-1] |= same
    signature, key = signature[near], key[near]
    order = np.lexsort((key, signature))
    signature, key = signature[order], key[order]
    fresh = np.ones(len(key), dtype=bool)
    fresh[1:] = (signature[1:] != signature[:-1]) | (key[1:] != key[:-1])
    signature, key = signature[fresh], key[fresh]
    begin = np.flatnonzero(np.concatenate([[True], signature[1:] != signature[:-1]])) if len(key) else np.zeros(0, int)
    count = np.diff(np.concatenate([begin, [len(key)]]))
    common = np.repeat(count > COMMON, count)
    left, right = [], []
    here = np.flatnonzero(~common)
    last = np.repeat(begin + count, count)
    for step in range(1, COMMON):
        here = here[here + step < last[here]]
        if not len(here):
            break
        left.append(key[here])
        right.append(key[here + step])
    pairs = np.stack([np.concatenate(left), np.concatenate(right)], axis=1) if left else np.zeros((0, 2), np.uint64)
    if len(pairs):
        pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
        pairs = pairs[np.concatenate([[True], (pairs[1:] != pairs[:-1]).any(axis=1)])]
    found = [(pairs[:, 0], pairs[:, 1], None), (key[common], None, signature[common])]
    for a, b, shared in found:
        for lo in range(0, len(a), 1 << 16):
            part = slice(lo, lo + (1 << 16))
            columns = [
                pa.nulls(len(a[part]), pa.int64()) if x is None else pa.array(np.ascontiguousarray(x[part]).view(np.int64))
                for x in (a, b, shared)
            ]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "entry"])


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the graph between a batch's sets and their entries, only as many edges as hold its parts together."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = x = parent[up]
            return x

        edges = []
        for key, entries in zip(batch["key"].to_pylist(), batch["entries"].to_pylist(), strict=True):
            for entry in entries:
                if (a := root(key)) != (b := root(entry)):
                    parent[a] = b
                    edges.append((key, entry))
        a, b = zip(*edges, strict=True) if edges else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _sets(words: int, wanted: np.ndarray):
    """The sets of the documents whose id passes the filter."""

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chosen() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                place = batch["place"].to_numpy()
                yield batch.filter(pa.array((wanted[place >> 6] >> (place & 63).astype(np.uint64)) & _U(1) == 1))

        seen: set[int] = set()
        for _, key, grams, at, _ in _documents(chosen(), words):
            fresh = [i for i, k in enumerate(key.tolist()) if not (k in seen or seen.add(k))]
            blobs = [grams[at[i] : at[i + 1]].tobytes() for i in fresh]
            yield pa.RecordBatch.from_arrays([pa.array(key[fresh].view(np.int64)), pa.array(blobs, pa.binary())], ["key", "grams"])

    return gathered


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections between two lists of sets, by products of 0/1 matrices in column blocks."""
    def flat(sets):
        return np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)

    (i, x), (j, y) = flat(left), flat(right)
    if len(left) * len(right) <= 16:
        return np.array([[len(np.intersect1d(a, b, assume_unique=True)) for b in right] for a in left])
    both = np.intersect1d(x, y)
    out = np.zeros((len(left), len(right)), dtype=np.float32)
    for lo in range(0, len(both), 4096):
        some = both[lo : lo + 4096]

        def matrix(rows, values, count):
            place = np.searchsorted(some, values)
            hit = (place < len(some)) & (some[np.minimum(place, len(some) - 1)] == values)
            made = np.zeros((count, len(some)), dtype=np.float32)
            made[rows[hit], place[hit]] = 1
            return made

        out += matrix(i, x, len(left)) @ matrix(j, y, len(right)).T
    return out.astype(np.int64)


def _verify(percent: int):
    def verified(block: pa.Table) -> pa.Table:
        """Spanning links of one pair of blocks: each set with the smallest key it reaches here."""
        doc, first = np.unique(block["key"].to_numpy(), return_index=True)
        side, grams = block["side"].to_numpy()[first], block["grams"].take(first)
        sets = [np.frombuffer(x.as_py(), dtype=np.uint64) for x in grams]
        size = np.array([len(s) for s in sets])
        rows, columns = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
        if not len(rows) or not len(columns):
            return pa.table({"a": doc[:0], "b": doc[:0]})
        both = _shared([sets[i] for i in rows], [sets[j] for j in columns])
        union = size[rows][:, None] + size[columns][None, :] - both
        r, c = np.nonzero(100 * both >= percent * union)
        a, b = rows[r], columns[c]
        label = np.arange(len(doc))
        while True:
            before = label.copy()
            np.minimum.at(label, a, before[b])
            np.minimum.at(label, b, label[a])
            label = label[label]
            if (label == before).all():
                break
        moved = np.flatnonzero(label != np.arange(len(doc)))
        return pa.table({"a": doc[moved], "b": doc[label[moved]]})

    return verified


def _bitmap(ids: DataFrame) -> np.ndarray:
    """A filter of fixed size over ``place``, built by aggregation; a fuller one only lets more rows through."""
    words = ids.groupBy(F.shiftright("place", 6).alias("w")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")
    )
    out = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    table = words.toArrow()
    out[table["w"].to_numpy()] = table["bits"].to_numpy()
    return out.view(np.uint64)


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` for each row of ``docs`` (doc_id, text).

    Two documents link when the Jaccard similarity of their sets of ``words``-word n-grams is at
    least ``percent`` %. ``component_id`` is the smallest doc_id that links reach, its own included.
    Null and blank texts have the empty set and link with nothing. Repeated rows stay repeated. A row
    with a null doc_id keeps a null component.
    """
    spark = docs.sparkSession
    bands = Bands(percent)
    place = F.expr(f"cast(xxhash64(doc_id) & {(1 << FILTER_BITS) - 1} as bigint)").alias("place")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    described = stored(
        texts.mapInArrow(_describe(words, bands), "doc_id bigint, key bigint, n bigint, spare bigint, sketch array<bigint>"),
        "sets",
    )
    # Equal sets are one node. Its smallest document stands for it.
    nodes = stored(
        described.where("n > 0 and doc_id is not null").groupBy("key").agg(
            F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("spare").alias("spare")
        ),
        "nodes",
    )
    grams = described.agg(F.sum("n")).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), grams // 4_000_000)
    index = texts.where("doc_id is not null").mapInArrow(_index(words, bands, 4 * tasks), "part int, run binary")
    found = stored(
        index.repartition(tasks, "part").mapInArrow(_matches, "a bigint, b bigint, entry bigint"), "candidates"
    )

    sketched = nodes.join(described.select("key", "doc_id", "sketch"), ["key", "doc_id"]).dropDuplicates(["key"])
    side = [sketched.select(*(F.col(c).alias(f"{c}_{x}") for c in ("key", "n", "sketch"))) for x in "ab"]
    possible = (
        found.where("b is not null")
        .select(F.col("a").alias("key_a"), F.col("b").alias("key_b"))
        .distinct()
        .join(side[0], "key_a")
        .join(side[1], "key_b")
        .where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
        .where(f"{100 + percent} * {_differing_bits('sketch_a', 'sketch_b')} <= {100 - percent} * (n_a + n_b)")
        .select(F.col("key_a").alias("a"), F.col("key_b").alias("b"))
    )
    # Sets that lean on common entries: all those of one entry go into one cluster.
    common = found.where("entry is not null").groupBy(F.col("a").alias("key")).agg(F.collect_set("entry").alias("entries"))
    leaning = common.join(nodes, "key").where("2 * size(entries) > spare").select("key", "entries")
    gathered = leaning.mapInArrow(_forest, "a bigint, b bigint")
    clusters = connected_components(possible.union(gathered), "clusters")

    wanted = _bitmap(nodes.join(clusters, F.col("key") == F.col("node"), "left_semi").select(place))
    sets = texts.where("doc_id is not null").select("text", place).mapInArrow(_sets(words, wanted), "key bigint, grams binary")
    # Clusters also hold common entries, which are no sets.
    members = stored(clusters.join(nodes.select(F.col("key").alias("node"), "n"), "node"), "members")
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n") / BLOCK_GRAMS)).cast("int").alias("blocks")
    placed = members.join(members.groupBy("component").agg(blocks), "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # A cluster of one block meets itself; of more, each block meets each other once.
    pairs = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.struct(
        F.least("own", o).alias("i"), F.greatest("own", o).alias("j"),
        F.when(F.col("own") == o, 2).when(F.col("own") < o, 0).otherwise(1).alias("side"),
    )))
    units = (
        sets.join(placed, F.col("key") == F.col("node"))
        .select("component", "key", "grams", pairs.alias("p"))
        .select("component", "key", "grams", "p.i", "p.j", "p.side")
    )
    links = units.groupBy("component", "i", "j").applyInArrow(_verify(percent), "a bigint, b bigint")
    linked = connected_components(links, "links").join(nodes.select("key", "doc_id"), F.col("node") == F.col("key"))
    least = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = nodes.join(linked.join(least, "component").select("key", "component_id"), "key", "left").select(
        "key", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    own = described.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("key")).alias("key"))
    return own.join(named, "key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def ngram_jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the near-duplicate documents: five-word n-grams, similarity of 0.8 or more."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
