"""Token ids of the byte-level vocabulary of 50k entries, fast for ordinary texts and right for all.

The folder holds the vocabulary twice, as ranks and as a tokenizer file; both give the same ids. The ranks
are read much faster, but their encoder can't take very long runs of blanks, so such texts go to the other.
"""

from __future__ import annotations

import base64
import functools
import os
import re

import tiktoken
from tokenizers import Tokenizer

#: The vocabulary's split of text into pieces, written so that no branch is tried twice.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END_OF_TEXT = "<|endoftext|>"
MANY_BLANKS = 5000
_BLANKS = re.compile(rf"\s{{{MANY_BLANKS}}}")


class ByteVocabulary:
    """Of ``folder``, which defaults to TOKENIZER_DIR. Use ``vocabulary`` to load it once a process."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self.entries = sorted(ranks, key=ranks.__getitem__)
        self.end_of_text = len(ranks)
        self._fast = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    @functools.cached_property
    def _patient(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))
        tokenizer.encode_special_tokens = True
        return tokenizer

    def plain_ids(self, text: str) -> list[int]:
        """Ids of a text in which the names of special tokens are ordinary text."""
        if len(text) >= MANY_BLANKS and _BLANKS.search(text):
            return self._patient.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)

    def ids(self, text: str) -> list[int]:
        """Ids of a text in which the name of the end-of-text token stands for that token."""
        if END_OF_TEXT not in text:
            return self.plain_ids(text)
        first, *others = text.split(END_OF_TEXT)
        found = self.plain_ids(first)
        for part in others:
            found += [self.end_of_text, *self.plain_ids(part)]
        return found


@functools.cache
def vocabulary(folder: str | None = None) -> ByteVocabulary:
    return ByteVocabulary(folder or os.environ["TOKENIZER_DIR"])
