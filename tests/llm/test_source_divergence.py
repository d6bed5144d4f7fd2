"""The audit of sources against a plain-Python version, on small tables that include odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from accountlens.llm import source_divergence

DOCS = "text string, lang string, source string, value int, rank int"


def _by_hand(docs: list[tuple]) -> list[tuple]:
    counts, held, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source, *_ in docs:
        text, lang, source = text or "", lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
        groups.add((lang, source))
    rows = []
    for lang, source in groups:
        kept = [t for t, n in held[lang].items() if n >= 3]
        every = sum((counts[g] for g in groups if g[0] == lang), Counter())
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[x] for x in kept) + len(kept)) for t in kept}
        p, q = share(counts[lang, source]), share(every)
        pairs = []
        for _, other in (g for g in groups if g[0] == lang and g[1] != source):
            o = share(counts[lang, other])
            pairs.append((other, sum((p[t] - o[t]) ** 2 // o[t] for t in kept)))
        terms = [(t, (p[t] - q[t]) ** 2 // q[t]) for t in kept if counts[lang, source][t] and p[t] > q[t]]
        for part, items in (("pair", pairs), ("term", terms)):
            items.sort(key=lambda x: (-x[1], x[0].encode()))
            rows += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(items, 1) if part == "pair" or rank <= 200]
    return sorted(rows)


def _docs(rng: random.Random, sources: int) -> list[tuple]:
    words = [f"{a}{b}" for a in "abcdéÉß漢" for b in ("x", "Y", "zz", "—", "ﬁ", "")] + ["don't", "e-mail", "x1y", "\U0001f3ae", "�"]
    docs = [
        (" ".join(rng.choices(words, k=rng.randrange(1, 40))), rng.choice(["en", "de", None, ""]), rng.choice([None, *(f"s{i}" for i in range(sources))]), 1, 2)
        for _ in range(60 * sources)
    ]
    return docs + [(None, "en", "silent", 1, 2), ("", "fr", "a", 1, 2), ("one", "fr", "b", 1, 2), ("1 2", "xx", "alone", 1, 2)] + docs[:20]


@pytest.mark.parametrize(("rows", "parts"), [(1 << 16, 64), (7, 2)])
def test_audit_equals_plain_python(spark, monkeypatch, rows, parts):
    monkeypatch.setattr(source_divergence, "ROWS", rows)
    monkeypatch.setattr(source_divergence, "SOURCES", parts)
    docs = _docs(random.Random(rows), 4)
    found = source_divergence.audit_sources(spark.createDataFrame(docs, DOCS).repartition(3))
    assert sorted(map(tuple, found.collect())) == _by_hand(docs)


def test_audit_of_nothing(spark):
    assert source_divergence.audit_sources(spark.createDataFrame([], DOCS)).collect() == []


def test_shares_are_exact_for_large_counts():
    import numpy as np

    total = 3 * 10**13
    runs = source_divergence._runs(np.array([10**13, 10**13, 0]), np.array([1, 2, 5]), total)
    assert runs.ends.tolist() == [2, 5]
    assert runs.shares.tolist() == [1 + 10**9 * (10**13 + 1) // total, 1 + 10**9 // total]
