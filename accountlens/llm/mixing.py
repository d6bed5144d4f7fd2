"""Mixing of sources to target weights, under a token budget that is shared out down a tree.

The tree's levels are columns, such as domain, language and source. A node shares its budget among its
children by weight. A child that holds too few tokens gives its surplus to its siblings; only what a
whole branch can't use goes to the branch's own siblings. Each leaf then takes its documents in a seeded
random order, whole epochs first and then a prefix of the next.

No leaf is ever sorted as a whole. The order is a hash; token sums by leaf and hash range show in which
range a leaf's prefix ends, and only the documents of that range are ranked.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from accountlens.llm.storage import read_table, stored

RANGES = 4096
_MASK = (1 << 63) - 1

Weights = Mapping[tuple, float]


def share_out(budget: float, weights: Sequence[float], capacity: Sequence[float]) -> list[float]:
    """Split ``budget`` by weight, none above its capacity; what one can't take the others share."""
    given, open_ = [0.0] * len(weights), {i for i, c in enumerate(capacity) if c > 0 and weights[i] > 0}
    left = min(budget, sum(capacity[i] for i in open_))
    while open_ and left > 1e-9:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total >= capacity[i]}
        if not full:
            for i in open_:
                given[i] = left * weights[i] / total
            break
        for i in full:
            given[i] = capacity[i]
            left -= capacity[i]
        open_ -= full
    return given


def leaf_budgets(tokens: Mapping[tuple, int], weights: Weights, budget: float, epochs: int, evenness: float) -> dict[tuple, int]:
    """Tokens that each leaf gives. ``weights`` names tree nodes by their path; others weigh tokens ** evenness."""
    out: dict[tuple, int] = {}

    def descend(path: tuple, inside: Mapping[tuple, int], budget: float) -> None:
        depth = len(path)
        if all(len(leaf) == depth for leaf in inside):
            out[path] = int(budget)
            return
        children: dict[tuple, dict] = {}
        for leaf, n in inside.items():
            children.setdefault(leaf[: depth + 1], {})[leaf] = n
        names = sorted(children, key=str)
        sizes = [sum(children[c].values()) for c in names]
        own = [weights.get(c, None) for c in names]
        rest = 1 - sum(w for w in own if w is not None)
        free = sum(s**evenness for s, w in zip(sizes, own) if w is None) or 1
        own = [max(rest, 0) * s**evenness / free if w is None else w for s, w in zip(sizes, own)]
        for child, part in zip(names, share_out(budget, own, [s * epochs for s in sizes])):
            descend(child, children[child], part)

    if tokens:
        descend((), tokens, budget)
    return out


def mix_sources(
    docs: DataFrame, levels: Sequence[str], weights: Weights, share: float = 1.0, epochs: int = 4, evenness: float = 0.5, seed: int = 1
) -> DataFrame:
    """The rows of ``docs`` that make up the mixture, with ``epoch`` (from 0) added.

    The budget is ``share`` of all tokens (words apart by blanks). A path's weight is its part of its
    parent's budget. Children without a weight share what the named ones leave, by their size to the
    power ``evenness``. No document is used more than ``epochs`` times. A null in a level is a value of
    its own. Texts without tokens cost nothing and are taken with the ranges before the cut.
    """
    spark, names = docs.sparkSession, docs.drop("epoch").columns
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")
    place = F.xxhash64(F.lit(seed), *(F.col(c) for c in ("doc_id", "text"))).bitwiseAND(F.lit(_MASK))
    keyed = docs.drop("epoch").withColumn("_place", place)
    rows = (
        keyed.groupBy(*levels, F.shiftright("_place", 51).cast("int").alias("_range")).agg(F.sum(tokens).alias("_tokens"))
    )
    rows = stored(rows, "ranges")
    held = {tuple(r[:-1]): r[-1] for r in rows.groupBy(*levels).agg(F.sum("_tokens")).collect()}
    budgets = leaf_budgets(held, weights, share * sum(held.values()), epochs, evenness)
    plan = []
    for leaf, budget in budgets.items():
        whole = min(budget // held[leaf], epochs) if held[leaf] else 0
        plan.append((*leaf, int(whole), int(budget - whole * held[leaf])))
    kinds = StructType([docs.schema[c] for c in levels]).add("_whole", IntegerType()).add("_rest", LongType())
    plan = spark.createDataFrame(plan, StructType([type(f)(f.name, f.dataType, True) for f in kinds.fields]))
    # Each epoch turns the order of the hash by a mask of its own.
    plan = plan.withColumn("_turn", F.xxhash64(F.lit(seed), "_whole").bitwiseAND(F.lit(_MASK)))

    def matched(left: DataFrame, right: DataFrame) -> DataFrame:
        on = [left[c].eqNullSafe(right[c]) for c in levels]
        return left.join(right, on).select(left["*"], *(right[c] for c in right.columns if c not in levels))

    turned = matched(rows, plan).withColumn("_at", F.expr("_range ^ cast(shiftright(_turn, 51) as int)"))
    before = F.sum("_tokens").over(Window.partitionBy(*levels).orderBy("_at")) - F.col("_tokens")
    cut = turned.withColumn("_before", before).where("_before <= _rest").groupBy(*levels).agg(
        F.max(F.struct("_at", "_before")).alias("_cut")
    )
    plan = plan.join(
        cut.select(*(F.col(c).alias(f"_k_{c}") for c in levels), "_cut"), [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in levels]
    ).select(*plan.columns, F.col("_cut._at").alias("_end"), (F.col("_rest") - F.col("_cut._before")).alias("_left"))
    # Written, the plan has a known size (one row a leaf), by which Spark decides on a broadcast.
    placed = matched(keyed, stored(plan, "plan")).withColumn("_order", F.expr("_place ^ _turn")).withColumn("_at", F.shiftright("_order", 51).cast("int"))

    times = F.col("_whole") + (F.col("_at") < F.col("_end")).cast("int")
    sure = placed.where(times > 0).withColumn("epoch", F.explode(F.sequence(F.lit(0), times - 1)))
    edge = placed.where("_at = _end").withColumn("_sum", F.sum(tokens).over(
        Window.partitionBy(*levels).orderBy("_order").rowsBetween(Window.unboundedPreceding, 0)
    ))
    edge = edge.where("_sum <= _left").withColumn("epoch", F.col("_whole"))
    return sure.select(*names, "epoch").union(edge.select(*names, "epoch"))


#: Long documents teach long context, so they get the larger part.
DOMAIN_WEIGHTS = {("long",): 0.6, ("short",): 0.4}
LONG_WORDS_CHARS = 4000


def mixture(docs: DataFrame) -> DataFrame:
    """``docs`` mixed by domain (long or short form), language and source; English is half of each domain.

    Adds ``domain`` and ``epoch``, but a ``domain`` that ``docs`` has stays as it is.
    """
    form = F.when(F.length("text") >= LONG_WORDS_CHARS, "long").otherwise("short")
    weights = DOMAIN_WEIGHTS | {(d, "en"): 0.5 for (d,) in DOMAIN_WEIGHTS}
    mixed = mix_sources(docs.withColumn("_form", form), ["_form", "lang", "source"], weights)
    return mixed.drop("_form") if "domain" in docs.columns else mixed.withColumnRenamed("_form", "domain")


def source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of the training mixture, one row for each use."""
    return mixture(read_table(spark, tables_dir, "documents"))
