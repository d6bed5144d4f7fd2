"""Operators on documents against plain-Python versions, on small tables that include odd rows."""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from array import array

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from accountlens.llm import language, line_dedup, mixing, ngram_join, packing, personal_data

DOCS = "doc_id bigint, text string, lang string, source string"


def _words(rng: random.Random, n: int, size: int = 500) -> list[str]:
    return [f"w{rng.randrange(size)}" for _ in range(n)]


def _copies(rng: random.Random) -> list[str]:
    """Invented texts: families of edited copies, a line that many share, and odd ones."""
    texts = [None, "", " \n\t", "one", "One", "two words", "é É", "a b c d e", "A B\tC  d E", "x " * 3000]
    shared = " ".join(_words(rng, 12))
    for family in range(12):
        base = _words(rng, rng.choice([6, 9, 20, 60, 300]))
        for _ in range(rng.choice([1, 3, 70])):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = f"edit{rng.randrange(40)}"
            texts.append(" ".join(copy) + (f"\n{shared}" if family % 3 == 0 else ""))
    return texts


def _components(texts: list[str | None]) -> list[tuple[int, int, int]]:
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    root = list(range(len(texts)))

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [(i, len(s), find(i)) for i, s in enumerate(sets)]


@pytest.mark.parametrize("seed", [1, 2])
def test_near_duplicates_equal_all_pairs(spark, seed):
    texts = _copies(random.Random(seed))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    assert sorted(map(tuple, ngram_join.near_duplicates(docs).collect())) == _components(texts)


def test_near_duplicates_of_no_and_repeated_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "other text here"), (None, "a b c d e f"), (0, "a b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted(map(tuple, ngram_join.near_duplicates(docs).collect()), key=str)
    assert got == [(0, 2, 0), (1, 1, 1), (1, 2, 0), (1, 2, 0), (None, 2, None)]
    assert ngram_join.near_duplicates(docs.limit(0)).collect() == []


def test_near_copies_of_a_long_text_are_one_group(spark, monkeypatch):
    rng = random.Random(8)
    base = _words(rng, 60_000, 50_000)
    texts = []
    for i in range(56):
        copy = list(base)
        for _ in range(20):
            copy[rng.randrange(len(copy))] = f"edit{i}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    assert {r.component_id for r in ngram_join.near_duplicates(docs).collect()} == {0}
    monkeypatch.setattr(ngram_join, "BLOCK_GRAMS", 500_000)  # several blocks, some of few sets
    assert {r.component_id for r in ngram_join.near_duplicates(docs).collect()} == {0}


def test_extra_columns_pass_through_the_stages(spark):
    rng = random.Random(12)
    extra = ["row", "dropped", "score", "domain", "epoch", "rejected", "doc", "a.b"]
    rows = [(i, " ".join(_words(rng, 40)), "en" if i % 2 else "de", "s", 0, *(f"{c}{i}" for c in extra)) for i in range(60)]
    kinds = DOCS + ", n_chars bigint, " + ", ".join(f"`{c}` string" for c in extra)
    docs = spark.createDataFrame(rows, kinds)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "stage")
        found = docs.collect()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", *extra] and found, name
        assert all(list(r)[5:] == [f"{c}{r.doc_id}" for c in extra] for r in found), name
    empty = spark.createDataFrame([], kinds)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").collect() == []


def test_only_near_duplicates_are_dropped(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "other text here"), (2, "a b c d e f"), (None, "a b c d e f"), (None, "text without id")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([rows[0], rows[2], *rows[4:]], key=str)


def test_languages_are_told_apart(spark):
    rng, parts = random.Random(3), {"xa": ["ka", "lo", "mi"], "xb": ["sch", "ung", "er"], "xc": ["ção", "nh", "ei"]}
    rows = [(i, " ".join("".join(rng.choices(p, k=3)) for _ in range(30)), lang) for i in range(240) for lang, p in [rng.choice(list(parts.items()))]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.fit_languages(docs.where("doc_id < 160"))
    odd = spark.createDataFrame([(-1, None, None), (-2, "12 !", "xa"), (-3, "", None)], docs.schema)
    got = language.identify_languages(docs.where("doc_id >= 160").union(odd).withColumn("score", F.lit("old")), model).collect()
    assert all(r.lang_pred == ("und" if r.doc_id < 0 else r.lang) and 0 <= r.score <= 1 for r in got) and len(got) == 83
    assert all(r.rejected == (r.doc_id < 0) for r in got)
    # Without labels nothing is learned, and only texts without letters are rejected.
    unlabelled = language.identify_languages(odd.union(docs.limit(5)), language.fit_languages(docs.limit(0))).collect()
    assert [(r.lang_pred, r.score, r.rejected) for r in unlabelled] == [("und", 0.0, True)] * 3 + [("und", 0.0, False)] * 5
    without_ids = language.fit_languages(docs.withColumn("doc_id", F.lit(None).cast("bigint")))
    assert sorted(without_ids.languages) == ["xa", "xb", "xc"]


def test_passages_stay_with_their_first_holder(spark):
    passage = "\n".join(" ".join(f"p{i}{j}" for j in range(15)) for i in range(3))
    rows = [(1, f"start\n{passage}\nend"), (2, passage), (3, f"own line of text\n{passage}\nlast"), (4, None), (5, "own line of text"), (3, None), (None, passage)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = [tuple(r) for r in line_dedup.remove_repeated_passages(docs).collect()]
    want = [(1, rows[0][1], 0), (2, "", 3), (3, "own line of text\nlast", 3), (4, None, 0), (5, rows[4][1], 0), (3, None, 0), (None, passage, 0)]
    assert sorted(got, key=str) == sorted(want, key=str)


def _left(spark, texts: list[str]) -> list[str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return [r.text for r in line_dedup.remove_repeated_passages(docs).orderBy("doc_id").collect()]


def test_passages_of_frequent_lines_are_found(spark):
    lines = [" ".join(f"p{i}{j}" for j in range(20)) for i in range(3)]
    # The first holders have the lines singly, so only the documents after them share the passage.
    got = _left(spark, [*lines, *(f"own {i}\n" + "\n".join(lines) for i in range(8))])
    assert got == [*lines, "own 0\n" + "\n".join(lines), *(f"own {i}" for i in range(1, 8))]


def test_moved_and_recurring_passages_are_found(spark):
    p, q = ("\n".join(" ".join(f"{x}{i}{j}" for j in range(15)) for i in range(3)) for x in "pq")
    got = _left(spark, [f"{p}\n{q}", f"{q}\n{p}", f"own a\n{p}\nown b\n{p}\nown c"])
    assert got == [f"{p}\n{q}", "", "own a\nown b\nown c"]


def test_repeated_lines_equal_all_runs():
    rng = random.Random(6)
    for _ in range(500):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(25))] for _ in "ab")
        words = [3 * x for x in a]
        runs = [(i, j) for i in range(len(a)) for j in range(i + 1, len(a) + 1) if sum(words[i:j]) >= 25]
        want = {k for i, j in runs if any(a[i:j] == b[m : m + j - i] for m in range(len(b))) for k in range(i, j)}
        assert line_dedup.repeated(a, b, words, 25) == sorted(want)


def test_short_lines_and_scripts_without_blanks_are_found(spark):
    verse = "\n".join(f"short line{i}" for i in range(20))
    # Invented strings of Chinese and Thai letters.
    chinese, thai = ("".join(chr(start + i % 40) for i in range(200)) for start in (0x4E00, 0x0E01))
    passages = [verse, chinese, thai]
    assert _left(spark, [*passages, *(f"own\n{x}" for x in passages), "\n" * 40, "\n" * 40]) == [*passages, *["own"] * 3, *["\n" * 40] * 2]


def test_alignment_blocks_match_and_keep_order():
    rng = random.Random(5)
    for _ in range(300):
        a, b = ([rng.randrange(12) for _ in range(rng.randrange(15))] for _ in "ab")
        blocks = line_dedup.align(a, b)
        assert all(a[i : i + n] == b[j : j + n] for i, j, n in blocks)
        assert all(i + n <= k and j + n <= m for (i, j, n), (k, m, _) in zip(blocks, blocks[1:], strict=False))
    assert line_dedup.align([1, 2, 3, 9, 4, 5], [7, 1, 2, 3, 4, 5]) == [(0, 1, 3), (4, 4, 2)]


def test_shortages_go_to_siblings_first():
    held = {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 1000, ("b", "y"): 1000}
    halves = {k: 0.5 for k in [("a",), ("b",), *held]}
    assert mixing.leaf_budgets(held, halves, 400, 1, 0.5) == {("a", "x"): 10, ("a", "y"): 190, ("b", "x"): 100, ("b", "y"): 100}
    assert mixing.leaf_budgets(held, halves, 400, 2, 0.5)[("a", "x")] == 20
    assert mixing.leaf_budgets({}, {}, 0, 1, 0.5) == {}


def test_mixture_meets_budgets_whatever_the_partitions(spark):
    rows = [(i, "w " * (i % 7 + 1), "en" if i % 10 else None, "s") for i in range(2000)]
    docs = spark.createDataFrame(rows, DOCS)
    weights = {("en",): 0.5, (None,): 0.5}
    first, again = (sorted(map(tuple, mixing.mix_sources(docs.repartition(n), ["lang"], weights, epochs=3).select("doc_id", "epoch").collect())) for n in (1, 5))
    assert first == again and len(set(first)) == len(first)
    size = {r[0]: len(r[1].split()) for r in rows}
    used = {lang: sum(size[d] for d, _ in first if (d % 10 == 0) == (lang is None)) for lang in ("en", None)}
    held = sum(size[d] for d in size if d % 10 == 0)
    assert used[None] == 3 * held and 0 <= sum(size.values()) - sum(used.values()) <= 7


def test_mixture_of_no_rows(spark):
    assert mixing.mixture(spark.createDataFrame([], DOCS)).collect() == []


def test_packing_is_gapless_and_exact(spark):
    rng = random.Random(7)
    texts = [None, "", "é" * 9, "a <|endoftext|> b", " ".join(_words(rng, 9000))] + [" ".join(_words(rng, rng.randrange(300))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    pieces = packing.pack_texts(docs, packing.Limits(tokens=256, segments=8, loss=256)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    made: dict = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(made.setdefault(p.doc_id, array("I"))) and len(p.ids) == 4 * p.length
        made[p.doc_id].frombytes(bytes(p.ids))
    assert {d: list(ids) for d, ids in made.items()} == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p.offset, p.length) for p in pieces if p.sequence_id == sequence)
        assert len(own) <= 8 and sum(n for _, n in own) <= 256
        assert all(o == sum(n for _, n in own[:i]) for i, (o, _) in enumerate(own))


def test_very_short_texts_fill_their_sequences(spark):
    docs = spark.range(9000).selectExpr("id as doc_id", "if(id % 3 = 0, null, 'a b') as text").coalesce(1)
    sizes = packing.pack_texts(docs, packing.Limits(segments=2048)).groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()
    assert sum(r.n for r in sizes) == 3000 + 6000 * 3
    assert all(r.n == 2048 or r.n & (r.n - 1) == 0 for r in sizes)


def test_limits_hold_for_examples_that_may_not_be_cut():
    rng, packer = random.Random(9), packing.Packer(packing.Limits(tokens=100, segments=4, loss=50, cut=False))
    examples = [(i, n, max(0, n - rng.randrange(50))) for i in range(3000) for n in [rng.randrange(1, 100)]]
    sequences = [s for i, n, quiet in examples for s in packer.add(i, n, quiet)] + list(packer.close())
    assert sorted(p[0] for s in sequences for p in s) == list(range(3000))
    for s in sequences:
        assert len(s) <= 4 and sum(b - a for _, a, b, *_ in s) <= 100
        assert sum(examples[i][1] - examples[i][2] for i, *_ in s) <= 50


#: The formats as the operator defines them, for Python's matcher.
FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind: str, text: str) -> bool:
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(x) <= 255 for x in text.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_strict_personal_data_matches_python(spark):
    rng = random.Random(11)
    # Invented texts of characters and numbers that the formats are made of.
    bits = ["@", ".", "a", "b.c", "+", "1", "4111 1111 1111 1111", "-", " ", "😀", "é", "(", ")", "255", "256", "+1 555 123 4567", "x@y.z", "1.2.3.4", "%", "\n"]
    texts = [None, "", "a" * 50_000 + "@", "1" * 50_000] + ["".join(rng.choices(bits, k=rng.randrange(30))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    none = personal_data.SpanModel([(1.0, -1.0)], 0.0)
    for row in personal_data.find_personal_data(docs, none, none).collect():
        for kind, pattern in FORMATS.items():
            want = [m.span() for m in re.finditer(pattern, row.text or "") if _valid(kind, m[0])]
            assert [tuple(s) for s in row.found[kind]] == want, (kind, row.text)


@pytest.fixture(scope="module")
def models(spark):
    return personal_data.SpanModel.secrets(spark), personal_data.SpanModel.numbers(spark)


def test_secrets_are_told_from_words(spark, models):
    key = f"{zlib.crc32(b'x'):08x}9f3b7c1d5e" * 2
    # Made-up credentials and plain text.
    rows = [(1, f'the token = "{key}" ends'), (2, "Donaudampfschifffahrtsgesellschaft 12 und mehr"), (3, "1234567890123456 ok")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string"), *models)
    assert {r.doc_id: [r.text[a:b] for a, b in r.found.secret] for r in found.collect()} == {1: [key], 2: [], 3: []}


def test_long_secrets_are_found_whole(spark, models):
    rng = random.Random(13)
    # Made-up signatures and a signed token.
    made = ["".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=n)) for n in (342, 1600, 40, 400, 342)]
    secrets = [made[0], made[1], ".".join(made[2:])]
    rows = [(0, f"signed {secrets[0]} here"), (1, f'key: "{secrets[1]}" ends'), (2, f"token={secrets[2]} ends"), (3, "-" * 2000 + "1")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string"), *models)
    assert {r.doc_id: [r.text[a:b] for a, b in r.found.secret] for r in found.collect()} == {0: secrets[:1], 1: secrets[1:2], 2: secrets[2:], 3: []}


def test_numbers_are_told_apart_by_format_and_context(spark, models):
    # Made-up phone, card and account numbers, and what each text should yield.
    private = {
        "reach us at (017) 555-7713 today": "(017) 555-7713", "or 555-017-7713.": "555-017-7713", "Tel. 030 1234567 ok": "030 1234567",
        "paid with card 378282246310005 then": "378282246310005", "the card 3782 822463 10005 is": "3782 822463 10005",
        "IBAN: DE89 3704 0044 0532 0130 00, thanks": "DE89 3704 0044 0532 0130 00", "to GB29 NWBK 6016 1331 9268 19 now": "GB29 NWBK 6016 1331 9268 19",
    }
    plain = ["on 2024-05-12 and 12.05.2024", "from 1998-2004 on", "some 12 345 678 people", "ISBN 978-3-16-148410-0", "pi is 3.14159265", "id 1234567890123456 ok", "+1 (017) 555-7713"]
    docs = spark.createDataFrame([(x,) for x in [*private, *plain]], "text string")
    found = {r.text: [r.text[a:b] for a, b in r.found.number] for r in personal_data.find_personal_data(docs, *models).collect()}
    assert found == {x: [y] for x, y in private.items()} | {x: [] for x in plain}


def test_long_texts_full_of_matches_take_seconds(spark, models):
    # Invented texts of a megabyte: short numbers, addresses, and keys that each meet a strict span.
    texts = ["12, " * 250_000, "1.2.3.4 " * 125_000, "a1b2c3d4e5f6a7b8c9@x.yz " * 40_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    began = time.monotonic()
    found = {r.doc_id: r.found for r in personal_data.find_personal_data(docs, *models).collect()}
    assert time.monotonic() - began < 60
    assert [len(found[0].card), len(found[1].ip), len(found[2].email), len(found[2].secret)] == [0, 125_000, 40_000, 0]
    assert found[1].ip[-1] == (999_992, 999_999)
