"""Personal data and secrets in texts, as character spans, with built-in functions only.

E-mail and IP addresses, card numbers and phone numbers follow strict formats and are taken as they match.
All else is proposed by generous generators, whose spans may overlap: values after words like ``token =``, long
runs of letters and digits, and numbers in groups (phone numbers without a plus sign, short card numbers, bank
accounts). Boosted trees score each candidate by its format and context, and those above a calibrated
threshold are kept.

The trees learn from made candidates: keys against words and names of files, phone numbers against dates and
amounts, and the like. They are turned into one SQL expression, so finding spans is a map over the texts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.llm.storage import read_table

#: Kinds and formats, in the order in which spans are listed. A match that could only start inside a run
#: of its first characters starts at the run's head, or where the last match ended; so a long run is read once.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: Generators of secrets: the value of an assignment, and, in texts with digits, a run that words seldom reach.
CUE = r"(?i:token|secret|password|passwd|api[_-]?key|key|auth)"
VALUE = r"""[^\s"'<>,;]{8,}+"""
RUN = r"(?<![A-Za-z0-9_/+=-])[A-Za-z0-9_/+=-]{16,}+"

#: Generator of numbers: a bank account with its country, or digits with at most a blank or a sign between them.
NUMBER = r"(?<![A-Za-z0-9+])(?:[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])|\(?[0-9](?:(?:\)\x20?|[\x20./-])?[0-9])++)"
NUMBER_DIGITS = (8, 32)
CONTACT = r"(?i:\b(?:tel|phone|telephone|telefon|tel[eé]fono|t[eé]l[eé]phone|t[eé]l|fax|mobile?|m[oó]vil|cell|handy|call|whatsapp))"
ACCOUNT = r"(?i:\b(?:card|karte|carte|tarjeta|visa|amex|account|acct|konto|compte|cuenta|iban))"

#: So many characters before a candidate are its context, as far back as the match before it.
CONTEXT = 20
FEATURES = ["length", "digits", "upper", "lower", "other", "switches", "distinct", "cue", "quoted"]
NUMBER_FEATURES = ["digits", "groups", "longest", "shortest", "bracket", "country", "checksum", "contact", "account", "zero", "hyphens", "dots", "blanks", "slashes", "year"]
TRAINING_ROWS = 4000


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is named."""
    return F.transform(F.array(value), use)[0]


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def _luhn(x: Column, least: int = 16) -> Column:
    """Whether the digits of ``x``, ``least`` to 19 of them, pass the checksum."""
    digits = _digits(x)
    places = F.transform(F.reverse(F.split(digits, "")), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)
    ))
    total = F.aggregate(places, F.lit(0), lambda n, d: n + d)
    return F.when(F.length(digits).between(least, 19), total % 10 == 0).otherwise(False)


def _no_spans() -> Column:
    return F.expr("cast(array() as array<struct<start:int,end:int>>)")


KINDS = {
    "email": (EMAIL, "@", lambda x: F.lit(True)),
    "ip": (IP, "0-9", lambda x: x.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")),
    "card": (CARD, "0-9", _luhn),
    "phone": (PHONE, "+", lambda x: F.length(_digits(x)).between(8, 15)),
}


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals (or maxima) of an array, by steps of 1, 2, 4 and so on.

    One step after the other would copy the growing array each time, which takes the square of its length.
    """
    def steps(x: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.length(F.bin(F.size(x))) - 1), lambda k: F.pow(F.lit(2), k).cast("int"))

    def widen(sums: Column, step: Column) -> Column:
        return F.transform(sums, lambda x, i: F.when(i >= step, combine(x, F.get(sums, i - step))).otherwise(x))

    return _once(values, lambda x: F.aggregate(steps(x), x, widen))


def _apart(spans: Column, taken: Column) -> Column:
    """The ``spans`` that meet none of the ``taken`` ones. Neither may be null; spans of one kind don't overlap.

    In order of where spans end and taken ones start, a span is free if no taken one before it reaches into it.
    """
    nobody = F.lit(None).cast("int")
    ends = F.transform(spans, lambda x: F.struct(x["end"].alias("at"), F.lit(0).alias("reach"), x["start"].alias("start")))
    starts = F.transform(taken, lambda x: F.struct(x["start"].alias("at"), x["end"].alias("reach"), nobody.alias("start")))

    def free(events: Column) -> Column:
        reach = _running(F.transform(events, lambda x: x["reach"]), F.greatest)
        placed = F.zip_with(events, reach, lambda x, far: F.struct(x["start"].alias("start"), x["at"].alias("end"), far.alias("far")))
        kept = F.filter(placed, lambda x: x["start"].isNotNull() & (x["far"] <= x["start"]))
        return F.transform(kept, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")))

    return F.when(F.size(spans) > 0, _once(F.array_sort(F.concat(ends, starts)), free)).otherwise(_no_spans())


def _matches(text: Column, pattern: str, needs: str) -> Column:
    """Leftmost matches that don't overlap: start and end in characters, text, and what stands before it.

    A match holds one of the characters ``needs``, so texts without any aren't searched.
    """
    hits = F.regexp_extract_all(text, F.lit(f"({pattern})"), 1)
    # \G keeps each gap next to the match before it, so the text is read once more and not once for each start.
    gaps = F.regexp_extract_all(text, F.lit(rf"(?s)\G(.*?)({pattern})"), 1)
    none = F.expr("cast(array() as array<struct<start:int,end:int,text:string,before:string>>)")

    def place(both: Column) -> Column:
        ends = _running(F.transform(both, lambda x: F.length(x["gap"]) + F.length(x["hit"])), lambda x, y: x + y)
        last = lambda x: F.right(x, F.lit(CONTEXT))
        return F.transform(ends, lambda end, i: F.struct(
            (end - F.length(both[i]["hit"])).alias("start"), end.alias("end"), both[i]["hit"].alias("text"),
            last(F.concat(F.coalesce(last(F.get(both, i - 1)["hit"]), F.lit("")), last(both[i]["gap"]))).alias("before"),
        ))

    pairs = lambda found: F.zip_with(gaps, found, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    searched = _once(hits, lambda found: F.when(F.size(found) > 0, _once(pairs(found), place)).otherwise(none))
    return F.when(text.contains(needs) if len(needs) == 1 else text.rlike(f"[{needs}]"), searched).otherwise(none)


def _features(text: Column, before: Column) -> list[Column]:
    """Of a candidate and the characters before it, in the order of FEATURES."""
    length = F.greatest(F.length(text), F.lit(1)).cast("double")
    part = lambda group: F.length(F.regexp_replace(text, f"[^{group}]", "")) / length
    return [
        length, part("0-9"), part("A-Z"), part("a-z"), part("^A-Za-z0-9"),
        F.regexp_count(text, F.lit("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])")) / length,
        F.size(F.array_distinct(F.split(text, ""))) / F.least(length, F.lit(64.0)),
        before.rlike(CUE + r"""["']?\s*[:=]\s*["']?$""").cast("double"), before.rlike("""["']$""").cast("double"),
    ]


def _number_features(text: Column, before: Column) -> list[Column]:
    """Of a number and the characters before it, in the order of NUMBER_FEATURES."""
    sizes = F.transform(F.regexp_extract_all(text, F.lit("([0-9A-Z]+)"), 1), F.length)
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    return [
        F.length(_digits(text)), F.size(sizes), F.array_max(sizes), F.array_min(sizes), text.startswith("("), text.rlike("^[A-Z]"), _luhn(text, 13),
        before.rlike(CONTACT + r"[^0-9]*$"), before.rlike(ACCOUNT + r"[^0-9]*$"), text.rlike(r"^\(?0"),
        count("-"), count("[.]"), count(r"\x20"), count("/"), text.rlike(r"(?<![0-9])(?:1[89]|20)[0-9]{2}(?![0-9])"),
    ]


def made_candidates(spark: SparkSession, rows: int = TRAINING_ROWS, seed: int = 1) -> DataFrame:
    """Invented candidates to learn from: ``text``, what stands ``before`` it, and ``secret`` (1 or 0)."""
    draw = lambda salt, n: F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), "id"), F.lit(n)).cast("int")
    sha = F.sha2(F.concat(F.lit(f"{seed}-"), F.col("id").cast("string")).cast("binary"), 256)
    base64 = F.regexp_replace(F.base64(F.unhex(sha)), "=", "")
    long = F.array_join(F.transform(F.sequence(F.lit(1), draw("l", 30) + 3), lambda i: F.regexp_replace(F.base64(F.unhex(F.sha2(F.concat(sha, i.cast("string")).cast("binary"), 256))), "=", "")), "")
    syllables = F.array(*(F.lit(x) for x in ("an", "ber", "con", "de", "el", "for", "gen", "in", "keit", "lo", "ment", "on", "ra", "schaft", "tion", "ver")))
    word = F.array_join(F.transform(F.sequence(F.lit(1), draw("n", 6) + 4), lambda i: F.element_at(syllables, (F.pmod(F.xxhash64("id", i), F.lit(16)) + 1).cast("int"))), "")
    number = F.regexp_replace(sha, "[a-f]", "7")
    secrets = [F.substring(sha, 1, 32), F.substring(sha, 1, 40), sha, base64, F.concat(F.lit("sk_"), F.substring(base64, 1, 24)), F.substring(base64, 5, 20), long]
    plain = [
        word, F.initcap(word), F.upper(word), F.concat(word, F.lit("-"), F.reverse(word)), F.substring(number, 1, 16), F.substring(number, 1, 19),
        F.concat(F.lit("2024-05-"), F.substring(number, 1, 2), F.lit("-"), word), F.concat(word, F.lit("/"), word, F.substring(number, 1, 2)), F.repeat(F.lit("-="), 12), F.repeat(F.substring(sha, 1, 1), 24),
        F.repeat(F.concat(word, F.lit("-"), F.substring(number, 1, 1), F.lit("/")), 12), F.repeat(F.lit("-=1"), 150),
    ]
    pick = lambda options, salt: F.element_at(F.array(*options), draw(salt, len(options)) + 1)
    secret = F.col("id") % 2 == 0
    cues = [F.lit(x) for x in ('token = "', "key: ", "password=", 'said "', "of the ", "", "und ", "(")]
    before = F.when(secret & (draw("c", 3) > 0), pick(cues[:3], "b")).when(draw("d", 12) == 0, pick(cues[:3], "b")).otherwise(pick(cues[3:], "b"))
    made = spark.range(0, rows, 1, 1)
    return made.select("id", F.when(secret, pick(secrets, "s")).otherwise(pick(plain, "p")).alias("text"), before.alias("before"), secret.cast("double").alias("secret"))


def made_numbers(spark: SparkSession, rows: int = TRAINING_ROWS, seed: int = 2) -> DataFrame:
    """Invented numbers to learn from, in the columns of ``made_candidates``.

    Some formats are personal wherever they stand, others only after a word that says so.
    """
    draw = lambda salt, n: F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), "id"), F.lit(n)).cast("int")
    digits = lambda salt, n: F.lpad(F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), "id"), F.lit(10**n)).cast("string"), n, "0")
    pick = lambda options, salt: F.element_at(F.array(*options), draw(salt, len(options)) + 1)
    # "#3" stands for three random digits.
    shape = lambda form: F.concat(*(digits(f"{form}{i}", int(x[1:])) if x[0] == "#" else F.lit(x) for i, x in enumerate(form.split("|"))))
    card = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda c: F.concat(F.lit("37"), digits("card", 12), c.cast("string"))), lambda x: _luhn(x, 13))[0]
    grouped = F.concat_ws(" ", F.substring(card, 1, 4), F.substring(card, 5, 6), F.substring(card, 11, 5))
    year = F.concat(pick([F.lit("19"), F.lit("20")], "century"), digits("year", 2))
    clear = [*map(shape, ("(|#3|) |#3|-|#4", "(|#3|)|#3|-|#4", "#3|-|#3|-|#4", "DE|#2| |#4| |#4| |#4| |#4| |#2", "FR|#18", "GB|#2| NWBK |#4| |#4| |#4| |#2")), grouped]
    vague = [*map(shape, ("0|#2| |#7", "0|#3|/|#7", "0|#1| |#2| |#2| |#2| |#2", "#3| |#3| |#4", "#3|.|#3|.|#4", "#10", "0|#10", "00|#2| |#2| |#7", "#4| |#4| |#4")), card]
    plain = [
        *map(shape, ("#2| |#3| |#3", "#1|.|#3|.|#3|.|#3", "978-|#1|-|#2|-|#6|-|#1", "978|#10", "#8", "#10", "#12", "#15", "#16", "#1|.|#9", "#2|.|#7", "#2| |#2| |#2| |#2| |#2", "#3| |#3| |#3", "#4| |#4", "#4|-|#4", "#3|/|#3|/|#3")),
        F.concat(year, F.lit("-05-1"), digits("day", 1)), F.concat(F.lit("12.05."), year), F.concat(year, F.lit("-"), year), F.concat(year, F.lit("-05-12 "), digits("hour", 2)), F.concat(year, F.lit("/"), year), F.concat(year, F.lit("0512103000")),
    ]
    private, which = F.col("id") % 2 == 0, draw("which", len(clear) + len(vague))
    cues = [F.lit(x) for x in ("phone: ", "Tel. ", "call me at ", "mobile ", "card ", "account no. ", "IBAN: ", "Konto ", "fax ")]
    others = [F.lit(x) for x in ("of the ", "", "in ", "und ", "No. ", "order ", "ISBN ", "(", "is ", "about ")]
    text = F.when(private, F.element_at(F.array(*clear, *vague), which + 1)).otherwise(pick(plain, "plain"))
    before = F.when(private & ((which >= len(clear)) | (draw("cue", 2) == 0)), pick(cues, "cues")).otherwise(pick(others, "others"))
    return spark.range(0, rows, 1, 1).select("id", text.alias("text"), before.alias("before"), private.cast("double").alias("secret"))


class SpanModel:
    """Boosted trees as nested conditions, and the threshold that spares all but 1 in 500 plain candidates."""

    def __init__(self, trees: list, threshold: float) -> None:
        self.trees, self.threshold = trees, threshold

    @classmethod
    def secrets(cls, spark: SparkSession) -> SpanModel:
        return cls.fit(made_candidates(spark), FEATURES, _features)

    @classmethod
    def numbers(cls, spark: SparkSession) -> SpanModel:
        return cls.fit(made_numbers(spark), NUMBER_FEATURES, _number_features, 20)

    @classmethod
    def fit(cls, made: DataFrame, names: list[str], features: Callable[[Column, Column], list[Column]], trees: int = 8) -> SpanModel:
        """Learn from half of the ``made`` candidates, and set the threshold by the other half."""
        values = features(F.col("text"), F.col("before"))
        named = made.select("*", *(c.cast("double").alias(n) for n, c in zip(names, values, strict=True)))
        rows = VectorAssembler(inputCols=names, outputCol="features").transform(named).cache()
        model = GBTClassifier(labelCol="secret", maxIter=trees, maxDepth=3, seed=1).fit(rows.where("id % 4 < 2"))
        score = vector_to_array("rawPrediction")[1]
        rest = model.transform(rows.where("id % 4 >= 2 and secret = 0")).select(score.alias("score"))
        threshold = rest.agg(F.percentile("score", F.lit(0.998))).first()[0]
        rows.unpersist()

        def walk(node) -> tuple | float:
            if node.subtreeDepth() == 0:
                return node.prediction()
            split = node.split()
            return split.featureIndex(), split.threshold(), walk(node.leftChild()), walk(node.rightChild())

        walked = [(weight, walk(tree._call_java("rootNode"))) for weight, tree in zip(model.treeWeights, model.trees, strict=True)]
        return cls(walked, max(threshold, 0.0))

    def score(self, features: Column) -> Column:
        """Of an array of feature values."""
        def tree(node: tuple | float) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            at, threshold, left, right = node
            return F.when(features[at] <= threshold, tree(left)).otherwise(tree(right))

        return reduce(lambda a, b: a + b, (F.lit(weight) * tree(root) for weight, root in self.trees))


def _likely(found: Column, model: SpanModel, features: Callable[[Column, Column], list[Column]]) -> Column:
    """The spans of ``found`` that the model scores above its threshold."""
    scored = F.transform(found, lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), F.array(*(f.cast("double") for f in features(x["text"], x["before"]))).alias("features"),
    ))
    return F.transform(F.filter(scored, lambda x: model.score(x["features"]) > model.threshold), _span)


def _span(x: Column) -> Column:
    return F.struct(x["start"].alias("start"), x["end"].alias("end"))


def _named_secrets(text: Column) -> Column:
    """Values after words like ``token =``."""
    values = _matches(text, rf"""(?<=[:=]["'\x20]{{0,3}}){VALUE}""", ":=")
    return F.filter(values, lambda x: x["before"].rlike(CUE + r"""["']?\s*[:=]\s*["']?$"""))


def _long_numbers(text: Column) -> Column:
    """Numbers with as many digits as phone, card and account numbers have."""
    short = lambda x: F.length(x) <= 2 * NUMBER_DIGITS[1]
    return F.filter(_matches(text, NUMBER, "0-9"), lambda x: short(x["text"]) & F.length(_digits(x["text"])).between(*NUMBER_DIGITS))


def find_personal_data(docs: DataFrame, secrets: SpanModel, numbers: SpanModel) -> DataFrame:
    """``docs`` with ``found``: an array of spans (start, end; characters, end exclusive) for each kind.

    The kinds are those of the strict formats, ``secret``, and ``number`` for phone, card and account numbers in
    looser formats. A null text counts as empty. A match of a strict format that fails its check is dropped
    whole. Every row is kept, repeated ones too; a column named ``found`` is replaced.
    """
    docs = docs.drop("found")
    text = F.coalesce(F.col("text"), F.lit(""))

    def checked(pattern: str, needs: str, good: Callable[[Column], Column]) -> Column:
        return F.transform(F.filter(_matches(text, pattern, needs), lambda x: good(x["text"])), _span)

    # One column after the other, since each is named more than once in the next. Of spans that meet, the strict
    # one stays, then the named secret, which a run may hold only a part of.
    spans = docs.select("*", *(checked(*rule).alias(f"__{kind}") for kind, rule in KINDS.items()))
    spans = spans.select(
        "*", F.concat(*(f"__{kind}" for kind in KINDS)).alias("__taken"),
        _likely(_named_secrets(text), secrets, _features).alias("__named"),
        _likely(_matches(text, RUN, "0-9"), secrets, _features).alias("__run"),
        _likely(_long_numbers(text), numbers, _number_features).alias("__number"),
    )
    for kind in ("__named", "__run", "__number"):
        spans = spans.withColumn(kind, _apart(F.col(kind), F.col("__taken")))
        spans = spans.withColumn("__taken", F.concat("__taken", kind))
    secret = F.array_sort(F.concat("__named", "__run"))
    found = F.struct(*(F.col(f"__{kind}").alias(kind) for kind in KINDS), secret.alias("secret"), F.col("__number").alias("number"))
    return spans.select(*(docs[c] for c in docs.columns), found.alias("found"))


def _listed(kinds: list[str]) -> Column:
    """Spans as kind:start:end, joined by commas."""
    def texts(kind: str) -> Column:
        return F.transform(F.col(f"found.{kind}"), lambda x: F.concat_ws(":", F.lit(kind), x["start"].cast("string"), x["end"].cast("string")))

    return F.array_join(F.concat(*map(texts, kinds)), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and secrets of every document: counts, all spans, and a digest of the strict ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, SpanModel.secrets(spark), SpanModel.numbers(spark))
    strict = list(KINDS)
    return found.select(
        "doc_id", *(F.size(f"found.{k}").cast("bigint").alias(f"n_{k}") for k in strict),
        F.sha2(_listed(strict).cast("binary"), 256).alias("base_sha256"), _listed([*strict, "secret", "number"]).alias("spans"),
    )
