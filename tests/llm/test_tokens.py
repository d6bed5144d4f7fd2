"""Operators that use tokenizers, against plain-Python versions, on small tables that include odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from accountlens.llm import secret_scan, token_alignment
from accountlens.llm.vocabulary import vocabulary

DOCS = "doc_id bigint, text string, extra int"
ODD = [
    None, "", " ", "a", "  two  blanks ", "line\n\n\tbreak\r\n", "é ﬁ 漢字かな交じり文 ไทย 🎮🎮", "▁ is a character", "a\x00b", "<|endoftext|> is text",
    "<s> <0x41> <unk>", "naïve café" * 50, "x" * 5000, " " * 6000 + "y", "the the the", "the the the",
]


def _texts(rng: random.Random) -> list[str | None]:
    words = ["token", "Wort", "mañana", "déjà", "running", "unbelievable", "42", "3.14", "—", "don't", "\n", "  "]
    return [*ODD, *(" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(60))]


def _byte_level() -> dict[str, int]:
    """Characters that stand for bytes in the byte-level vocabulary's file: printable ones for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(others)}


def _alignment_by_hand(texts: list[str | None]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    chars = _byte_level()
    rows, totals = [], Counter()
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(chars[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ids_b for p in [b.id_to_piece(i)]]
        if not text or b"".join(bytes_a) != f" {text}".encode() or b"".join(bytes_b) != f" {text}".encode():
            rows.append(([], [], [], []))
            continue
        at_a, at_b = (_spans(x) for x in (bytes_a, bytes_b))
        links = [(x, y) for x, (lo, hi) in zip(ids_a, at_a) for y, (start, end) in zip(ids_b, at_b) if lo < end and start < hi]
        cuts = sorted({hi for _, hi in at_a} & {hi for _, hi in at_b})
        groups, low = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, (_, hi) in zip(ids, at) if low < hi <= cut) for ids, at in ((ids_a, at_a), (ids_b, at_b))))
            low = cut
        rows.append((ids_a, ids_b, groups, links))
        totals.update(links)
    best = Counter()
    for (_, y), n in totals.items():
        best[y] = max(best[y], n)
    return [
        (
            i, len(ids_a), len(ids_b), len(groups), len(links), sum(totals[x] == best[x[1]] for x in links), sum(totals[x] for x in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for i, (ids_a, ids_b, groups, links) in enumerate(rows)
    ]


def _spans(parts: list[bytes]) -> list[tuple[int, int]]:
    at, spans = 0, []
    for part in parts:
        spans.append((at, at + len(part)))
        at += len(part)
    return spans


def test_alignment_equals_plain_python(spark):
    texts = _texts(random.Random(1))
    docs = spark.createDataFrame([(i, x, 0) for i, x in enumerate(texts)], DOCS).repartition(3)
    expected = _alignment_by_hand(texts)
    assert sorted(map(tuple, token_alignment.compare_tokenizers(docs).collect())) == expected
    aligned = token_alignment.stored(token_alignment.align(docs), "test-aligned")
    counts = token_alignment.stored(token_alignment.pair_counts(aligned), "test-counts")
    for frequent in (0, 10):  # most pairs are then joined
        assert sorted(map(tuple, token_alignment.score_links(aligned, counts, frequent).collect())) == expected


def test_alignment_of_nothing(spark):
    assert token_alignment.compare_tokenizers(spark.createDataFrame([], DOCS)).collect() == []


def test_ids_equal_those_of_the_tokenizer_file():
    words = vocabulary()
    slow = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(2)
    parts = ["<|endoftext|>", " ", "  ", "\n", "a", "Word", "é", "12", "'ll", "<|end", "　", "!?", "\t"]
    texts = [x or "" for x in ODD] + ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(2000)] + [" " * 2_000_000 + "x"]
    assert [words.ids(x) for x in texts] == [slow.encode(x, add_special_tokens=False).ids for x in texts]


def _formats_by_hand(text: str) -> list[tuple[int, int, int]]:
    assign = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def test_secrets_by_format_equal_plain_python(spark):
    # All keys here are made up for the test.
    rng = random.Random(3)
    draw = lambda alphabet, n: "".join(rng.choices(alphabet, k=n))
    def part() -> str:
        return rng.choice([
            draw("0123456789abcdef", rng.choice([31, 32, 40, 70])), "AKIA" + draw(string.ascii_uppercase + string.digits, rng.choice([11, 12, 16])),
            rng.choice(["token", "Api_Key", "apikey", "SECRET", "paſſword", "passwd", "toKen"]) + rng.choice(['"', "", "' "]) + rng.choice([":", " = ", "=", " "]) + rng.choice(["", '"']) + draw("aB3=/.-", rng.choice([3, 7, 8, 20])),
            "token", "=", " ", "é", "🎮", "word",
        ])
    texts = [None, "", *("".join(part() for _ in range(rng.randrange(12))) for _ in range(400))]
    docs = spark.createDataFrame([(i, x, 0) for i, x in enumerate(texts)], DOCS)
    for row in secret_scan.secret_report(docs).collect():
        expected = [(start, secret_scan.KINDS[kind], end) for start, kind, end in _formats_by_hand(texts[row.doc_id] or "")]
        listed = ",".join(f"{kind}:{start}:{end}" for start, kind, end in expected)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(x[1] == kind for x in expected) for kind in secret_scan.KINDS[:3]]
        assert [x for x in row.spans.split(",") if x and not x.startswith("random")] == [x for x in listed.split(",") if x]


def test_random_strings_are_found_and_ordinary_ones_are_not():
    # Random strings made up for the test stand for keys that no format names.
    rng = random.Random(4)
    words = vocabulary()
    alphabets = [string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.ascii_lowercase + string.digits]
    keys = ["".join(rng.choices(rng.choice(alphabets), k=rng.randrange(24, 80))) for _ in range(2000)]
    found = sum(any(kind == "random" for _, kind, _ in secret_scan.secret_spans(f"see {x} there", words)) for x in keys)
    assert found >= 0.99 * len(keys)
    plain = [
        "getHttpResponseCodeFromServer2", "user_account_id_2024_03_01", "x86_64-unknown-linux-gnu", "IMG_20240301_120501_0001", "v1-2-3-beta-20240101",
        "550e8400-e29b-41d4-a716-446655440000", "9233A8ECF7C5B09FE5949719B6B82BC439E9329B", "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
        "Donaudampfschifffahrtsgesellschaft", "com/example/project/module2", "1234567890123456789012345", "-" * 400, "=-" * 300, "x" * 100_000,
    ]
    assert {x: secret_scan.secret_spans(x, words) for x in plain} == {x: [] for x in plain}


@pytest.mark.parametrize("text", ["token = ", "secret:" * 50_000, "AKIA" * 50_000, "a1" * 200_000, "ab-" * 100_000])
def test_long_texts_of_near_matches_take_linear_time(text):
    assert len(secret_scan.secret_spans(text, vocabulary())) <= 1
