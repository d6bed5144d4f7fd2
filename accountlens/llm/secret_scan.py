"""Secrets in texts: assigned values, access keys and hex keys by format, other keys by how badly they tokenise.

A vocabulary learnt from text holds long pieces of words and code, so ordinary strings take few tokens. Random
strings take one token for every one or two characters. A long run of letters and digits with few characters
per token is therefore a secret, unless it is a known kind of digest (checksums are random too, but public) or
an identifier put together from words and numbers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.llm.storage import read_table
from accountlens.llm.vocabulary import ByteVocabulary, vocabulary

#: Formats of secrets, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}+")

#: What may be a random string, and how few characters a token it then has at most.
RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+")
MOST_CHARS_PER_TOKEN = 1.9
#: Hex digests of the usual lengths, universally unique ids, and base64 digests that name their function.
DIGEST = re.compile(
    r"(?:0x)?(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{48}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|(?:md5|sha(?:1|256|384|512))[-=][A-Za-z0-9+/]++=*"
)
#: Words and numbers, each word at most once before its number, joined by punctuation.
IDENTIFIER = re.compile(r"(?:(?:[A-Z]?[a-z]++|[A-Z]++)?+[0-9]*+[-+/_=]++)*+(?:[A-Z]?[a-z]++|[A-Z]++)?+[0-9]*+")

SPANS = "array<struct<kind:string,start:int,end:int>>"


def chars_per_token(text: str, words: ByteVocabulary) -> float:
    return len(text) / max(len(words.plain_ids(text)), 1)


def random_runs(text: str, words: ByteVocabulary) -> Iterator[tuple[int, int]]:
    """Runs that tokenise badly and are neither digests nor identifiers."""
    for found in RUN.finditer(text):
        run = found[0]
        if not DIGEST.fullmatch(run) and not IDENTIFIER.fullmatch(run) and chars_per_token(run, words) <= MOST_CHARS_PER_TOKEN:
            yield found.span()


def secret_spans(text: str, words: ByteVocabulary) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every secret in one text, in order; random runs that meet a known format are left out."""
    spans = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        spans += [(0, *m.span()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8]
    if "AKIA" in text:
        spans += [(1, *m.span()) for m in ACCESS.finditer(text)]
    spans += [(2, *m.span()) for m in HEX.finditer(text)]
    known = sorted((start, end) for _, start, end in spans)
    at = reach = 0
    for start, end in random_runs(text, words):
        while at < len(known) and known[at][0] < end:
            reach = max(reach, known[at][1])
            at += 1
        if reach <= start:
            spans.append((3, start, end))
    return [(start, KINDS[kind], end) for start, kind, end in sorted((start, kind, end) for kind, start, end in spans)]


def secrets(text: Column, folder: str | None = None) -> Column:
    """The secrets of a text column as an array of spans (kind, start, end), by start and then by kind.

    Starts and ends count characters, ends are exclusive. A null or empty text has no secrets. ``folder``
    holds the vocabulary on every machine and defaults to TOKENIZER_DIR.
    """
    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        words = vocabulary(folder)
        offsets, kinds, starts, ends = [0], [], [], []
        for value in texts:
            for start, kind, end in secret_spans(value.as_py() or "", words):
                kinds.append(kind)
                starts.append(start)
                ends.append(end)
            offsets.append(len(kinds))
        spans = pa.StructArray.from_arrays([pa.array(kinds, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], ["kind", "start", "end"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)

    return scan(text)


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def secret_report(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text), repeated ones too: counts of the known formats, a digest of
    their spans, and all spans as text. Other columns of ``docs`` are not read."""
    found = docs.select("doc_id", secrets(F.col("text"), folder).alias("found"))
    formats = F.filter("found", lambda x: x["kind"] != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(_listed(formats).cast("binary"), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document."""
    return secret_report(read_table(spark, tables_dir, "documents"))
