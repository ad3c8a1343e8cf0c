"""Token ids of whole texts from a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import json
import os
import re
import sys
from array import array
from functools import lru_cache

#: How the vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same where no two white-space characters meet; without look-ahead it is several times faster.
PLAIN_PATTERN = PATTERN.replace(r"|\s+(?!\S)", "")
_WHITE_RUN = re.compile(r"\s\s")


class TextEncoder:
    """Encodes by a file of ranks; ``special`` names strings that are one token wherever they occur."""

    def __init__(self, path: str, special: tuple[tuple[str, int], ...] = ()):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._any, self._plain = (
            tiktoken.Encoding("byte_bpe", pat_str=p, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
            for p in (PATTERN, PLAIN_PATTERN))
        self._special = re.compile("|".join(re.escape(text) for text, _ in special)) if special else None
        self._with_special = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks,
                                               special_tokens=dict(special))
        #: The number of bytes of each token.
        self.lengths = {rank: len(token) for token, rank in ranks.items()}

    def ids(self, text: str) -> list[int]:
        if self._special and self._special.search(text):
            return self._with_special.encode(text, allowed_special="all")
        return (self._any if _WHITE_RUN.search(text) else self._plain)(text)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        ids = array("I", self.ids(text))
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()


@lru_cache(maxsize=2)
def encoder(path: str, special: tuple[tuple[str, int], ...] = ()) -> TextEncoder:
    """The encoder of a vocabulary file, loaded once for each Python process."""
    return TextEncoder(path, special)


def special_tokens(path: str) -> tuple[tuple[str, int], ...]:
    """The special tokens that a tokenizer's JSON file names, with their ids."""
    with open(path, encoding="utf-8") as file:
        return tuple((t["content"], t["id"]) for t in json.load(file)["added_tokens"] if t["special"])


def vocabulary_path(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
