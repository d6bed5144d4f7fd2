"""Operators on vectors, pages and conversations against plain-Python versions."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from accountlens.llm import embedding_dedup, preferences, topk_search, warc
from accountlens.llm.components import connected_components

VECTORS = "vec_id bigint, embedding array<float>, label int"


def _vectors() -> list[tuple]:
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + rng.normal(size=16) * 0.25).astype(np.float32).tolist(), i % 3) for i in range(600)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    rows += [(600 + i, v, 0) for i, v in enumerate(odd)] + [(700 + i, rows[0][1], 0) for i in range(5)] + [(800, rows[0][1], None)]
    return rows


def test_vector_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL", 100)
    monkeypatch.setattr(embedding_dedup, "BLOCK", 32)
    rows = _vectors()
    usable = [r for r in rows if r[2] is not None and not 600 <= r[0] < 700]
    unit = np.array([r[1] for r in usable], dtype=float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & np.equal.outer([r[2] for r in usable], [r[2] for r in usable])
    least = np.array([r[0] for r in usable])
    for _ in usable:
        least = np.where(linked, least[None, :], 10**6).min(axis=1)
    want = {r[0]: (int(n) - 1, int(c)) for r, n, c in zip(usable, linked.sum(axis=1), least, strict=True)}
    got = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {r[0]: want.get(r[0], (0, r[0])) for r in rows}
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert embedding_dedup.near_duplicate_vectors(spark.createDataFrame([], VECTORS)).collect() == []


@pytest.mark.parametrize("width", [4, 16, 64])
def test_no_link_is_lost_between_cells(spark, monkeypatch, width):
    monkeypatch.setattr(embedding_dedup, "CELL", 60)
    rng = np.random.default_rng(width)
    first = rng.normal(size=(1500, width))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    aside = rng.normal(size=first.shape)
    aside -= (aside * first).sum(axis=1, keepdims=True) * first
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    vectors = np.concatenate([first, 0.9305 * first + np.sqrt(1 - 0.9305**2) * aside])  # pairs that only just link
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>, label int")
    want = (vectors @ vectors.T >= 0.93).sum(axis=1) - 1
    got = {r.vec_id: r.n_links for r in embedding_dedup.near_duplicate_vectors(frame).collect()}
    assert got == dict(enumerate(want.tolist()))


def test_search_is_exact_for_large_components(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(size=4) * 10.0 ** (i % 9)).tolist()) for i in range(120)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").write.parquet(str(tmp_path / "embeddings.parquet"))
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    want = []
    for q in (0, 50, 100):
        ranked = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1)]
    assert sorted(map(tuple, topk_search.exact_vector_search(spark, str(tmp_path)).collect())) == want


def test_search_equals_full_scoring(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "SHARD", 64)
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-3, 4, 6).tolist()) for i in range(300)]
    frame = spark.createDataFrame(rows, "vec_id bigint, values array<int>")
    got = sorted(map(tuple, topk_search.top_k(frame, frame.where("vec_id % 20 = 0")).collect()))
    want = []
    for i, q in rows[::20]:
        ranked = sorted((-int(np.dot(q, v)), j) for j, v in rows if j != i)[:5]
        want += [(i, rank, j, -s) for rank, (s, j) in enumerate(ranked, 1)]
    assert got == want
    assert topk_search.top_k(frame.limit(1), frame.limit(1)).collect() == []


def test_archives_survive_pages_that_quote_records(spark, tmp_path):
    # Made-up pages, some with the marks of records inside.
    quote = "WARC/1.0\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    html = ["x" * 200, "x" * 200, None, f"a{quote}b", quote, "WARC/1.0\r\n" * 2, "é" * 60 + quote * 2 + "WARC/1.0\r\nContent-Length: 99999999999999999999\r\n\r\n", "\r\n\r\n"]
    pages = spark.createDataFrame([(i, "http://a b", h) for i, h in enumerate(html)], "page_id bigint, url string, html string")
    warc.write_archives(pages.coalesce(2), str(tmp_path / "archives"))
    got = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "archives")).collect()}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        r, payload = got[f"<urn:page:{i}>"], (h or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "<urn:page:0>") if i == 1 else ("response", None))


def test_preferences_share_one_prompt(spark):
    # Made-up turns.
    ask, good, bad, more = ("user", "Why?"), ("assistant", "Because."), ("assistant", None), ("user", "And?")
    rows = [(1, [ask, good], [ask, bad]), (2, [ask, good, more, good], [ask, good]), (3, [ask], [ask]), (4, None, [good])]
    kind = "array<struct<role:string,text:string>>"
    got = {r.id: r for r in preferences.format_preferences(spark.createDataFrame(rows, f"id int, chosen {kind}, rejected {kind}")).collect()}
    assert [got[i].shared_turns for i in (1, 2, 3, 4)] == [1, 2, 1, 0]
    assert got[1].prompt == "<|user|>\nWhy?<|end|>\n" and got[1].usable and not got[2].usable
    assert [got[1].chosen_text[a:b] for a, b in got[1].chosen_spans] == ["Because.<|end|>\n"]
    assert [got[2].chosen_text[a:b] for a, b in got[2].chosen_spans] == ["Because.<|end|>\n"] and got[2].rejected_text == ""
    assert (got[3].chosen_text, got[3].rejected_text, got[4].chosen_text) == ("", "", "")


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(100)] + [(200, 201), (201, 200), (300, 300), (None, 1)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()))
    assert got == {i: 0 for i in range(101)} | {200: 200, 201: 200}
