"""Byte-level BPE encoding and decoding of whole texts.

A text is split into pieces before its bytes are merged: a contraction, a run
of letters, numbers or other marks with at most one space before it, or white
space.  Where a piece begins depends on the characters before, however far
back, so this is the work of a finite automaton.  It runs over arrays: every
character becomes a symbol, every symbol a function from state to state, and
since composing functions is associative, all states follow from a blocked scan.
No regular expression looks at a text.

Each piece is looked up among the pieces met before; only new ones are merged
pair by pair.  The ids keep the byte offset at which each of them ends, so
decoding puts every token where it belongs, and parts of a text can be decoded alone.

A null text is encoded like an empty one.  Texts may repeat and be of any length.
"""

from __future__ import annotations

import base64
import heapq
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Stands between texts; no text can hold half a surrogate pair.
BREAK = "\ud800"
_IDS = np.dtype("<u4")
_BATCH_CHARS = 1 << 20
_KEPT_PIECES = 300_000
_DECODED_ROWS = 500
_CLASS_BLOCK = 0x800
_LONG_PIECE = 300
_NO_TOKEN = 1 << 32

# What a character is.
_OTHER, _LETTER, _NUMBER, _SPACE, _WHITE, _BREAK = range(6)

# States: what the piece that is open before a character can go on with.
NOTHING, LETTERS, NUMBERS, OTHERS, ANY, WHITE, TWO_MORE, ONE_MORE = range(8)
STATES = range(8)

# Symbols: characters with what follows them, as far as it matters.  White space is "last" if
# a visible character follows it; an apostrophe can begin a contraction of two or three characters.
S_OTHER, S_LETTER, S_NUMBER, S_WHITE, S_LAST_SPACE, S_LAST_WHITE, S_SHORT, S_LONG, S_BREAK = range(9)


def step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a piece begins at this symbol."""
    if symbol == S_BREAK:
        return NOTHING, True
    if state in (TWO_MORE, ONE_MORE):
        return (ONE_MORE if state == TWO_MORE else NOTHING), False
    if symbol == S_WHITE:
        return WHITE, state != WHITE
    if symbol in (S_LAST_SPACE, S_LAST_WHITE):
        return (ANY if symbol == S_LAST_SPACE else NOTHING), True
    if symbol in (S_SHORT, S_LONG) and state not in (OTHERS, ANY):
        return (ONE_MORE if symbol == S_SHORT else TWO_MORE), True
    run = {S_LETTER: LETTERS, S_NUMBER: NUMBERS}.get(symbol, OTHERS)
    return run, state not in (run, ANY)


def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that sequences of symbols make of the states.

    Returns the number of each symbol's function, the composition table and
    the functions themselves.  Function 0 leaves every state as it is.
    """
    single = [tuple(step(s, symbol)[0] for s in STATES) for symbol in range(9)]
    numbers = {tuple(STATES): 0}
    for f in (found := list(numbers)):      # grows while it is read
        for g in single:
            both = tuple(g[s] for s in f)
            if both not in numbers:
                numbers[both] = len(numbers)
                found.append(both)
    compose = [[numbers[tuple(g[s] for s in f)] for g in found] for f in found]
    return (np.array([numbers[f] for f in single], np.uint16), np.array(compose, np.uint16),
            np.array(found, np.uint8))


_OF_SYMBOL, _COMPOSE, _APPLY = _functions()
_BEGINS = np.array([[step(s, symbol)[1] for symbol in range(9)] for s in STATES])


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point, by the Unicode tables of the tokenizer library.

    They know more letters than those of older Python versions.
    The code points are judged in blocks, as all at once take over 100 MB.
    """
    import tiktoken

    single_bytes = {bytes([b]): b for b in range(256)}
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for kind, members in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_WHITE, r"\s+")):
        encoding = tiktoken.Encoding("class", pat_str=members, mergeable_ranks=single_bytes, special_tokens={})
        for first in range(0, len(classes), _CLASS_BLOCK):
            if not 0xD800 <= first < 0xE000:    # halves of surrogate pairs are no characters
                block = "".join(map(chr, range(first, first + _CLASS_BLOCK)))
                found = bytes(encoding.encode_ordinary(block)).decode()
                classes[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    classes[ord(" ")], classes[ord(BREAK)] = _SPACE, _BREAK
    return classes


def _symbols(codes: np.ndarray) -> np.ndarray:
    kinds = character_classes()[codes]
    following = np.append(kinds[1:], np.uint8(_BREAK))
    out = np.array([S_OTHER, S_LETTER, S_NUMBER, S_WHITE, S_WHITE, S_BREAK], np.uint8)[kinds]
    last = following <= _NUMBER
    out[last & (kinds == _SPACE)] = S_LAST_SPACE
    out[last & (kinds == _WHITE)] = S_LAST_WHITE
    marks = np.flatnonzero(codes == ord("'"))
    ahead = np.append(codes, [0, 0])
    first, second = ahead[marks + 1], ahead[marks + 2]
    out[marks[np.isin(first, [ord(c) for c in "stmd"])]] = S_SHORT
    for a, b in ("re", "ve", "ll"):
        out[marks[(first == ord(a)) & (second == ord(b))]] = S_LONG
    return out


def _states(symbols: np.ndarray) -> np.ndarray:
    """The state before every symbol, by a blocked scan over transition functions."""
    n = len(symbols)
    width = int(n ** 0.5) + 1
    blocks = np.zeros(width * width, np.uint16)
    blocks[1:n] = _OF_SYMBOL[symbols[:-1]]
    blocks = np.ascontiguousarray(blocks.reshape(width, width).T)  # one column for each block
    for i in range(1, width):
        blocks[i] = _COMPOSE[blocks[i - 1], blocks[i]]
    entry = np.zeros(width, np.uint8)       # NOTHING is open before the first block
    for k in range(1, width):
        entry[k] = _APPLY[blocks[-1, k - 1], entry[k - 1]]
    return _APPLY[blocks, entry].T.reshape(-1)[:n]


def piece_starts(text: str) -> np.ndarray:
    """Where the pieces of a text begin; breaks between texts are pieces of their own."""
    if not text:
        return np.zeros(0, np.int64)
    symbols = _symbols(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32))
    return np.flatnonzero(_BEGINS[_states(symbols), symbols])


class Codec(dict):
    """A vocabulary, and the ids (as bytes) of the pieces met so far."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        size = max(self.ranks.values()) + 1
        by_id = [b""] * size
        for token, rank in self.ranks.items():
            by_id[rank] = token
        self.lengths = np.array([len(token) for token in by_id], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.tokens = np.frombuffer(b"".join(by_id), np.uint8)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= _KEPT_PIECES:
            self.clear()
        ids = self[piece] = np.array(self.merge(piece.encode()), _IDS).tobytes()
        return ids

    def merge(self, piece: bytes) -> list[int]:
        """Merge the pair of least rank, the first one of equals, until no pair is a token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(piece) > _LONG_PIECE:
            return self.merge_long(piece)
        rank = self.ranks.get
        parts = [piece[i:i + 1] for i in range(len(piece))]
        pairs = [rank(piece[i:i + 2], _NO_TOKEN) for i in range(len(piece) - 1)]
        while pairs and (least := min(pairs)) < _NO_TOKEN:
            i = pairs.index(least)
            both = parts[i] = parts[i] + parts.pop(i + 1)
            del pairs[i]
            if i:
                pairs[i - 1] = rank(parts[i - 1] + both, _NO_TOKEN)
            if i < len(pairs):
                pairs[i] = rank(both + parts[i + 1], _NO_TOKEN)
        return [self.ranks[part] for part in parts]

    def merge_long(self, piece: bytes) -> list[int]:
        """The same through a queue, whose cost grows in proportion to the piece."""
        end = list(range(1, len(piece) + 1))    # where the part that begins here ends; 0: merged away
        before = list(range(-1, len(piece) - 1))
        queue: list[tuple[int, int, int]] = []

        def offer(start: int) -> None:
            middle = end[start]
            if middle < len(piece):
                rank = self.ranks.get(piece[start:end[middle]])
                if rank is not None:
                    heapq.heappush(queue, (rank, start, end[middle]))

        for start in range(len(piece) - 1):
            offer(start)
        while queue:
            _, start, stop = heapq.heappop(queue)
            middle = end[start]
            if not middle or middle >= stop or end[middle] != stop:
                continue                        # one of the two parts has changed since
            end[start], end[middle] = stop, 0
            if stop < len(piece):
                before[stop] = start
                offer(start)
            if before[start] >= 0:
                offer(before[start])
        ids, start = [], 0
        while start < len(piece):
            ids.append(self.ranks[piece[start:end[start]]])
            start = end[start]
        return ids

    def encode(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        joined = BREAK.join(texts)
        starts = piece_starts(joined)
        cuts = [*starts.tolist(), len(joined)]
        stops = np.cumsum([len(t) + 1 for t in texts]) - 1      # where each text ends
        first = 0
        for stop in np.searchsorted(starts, stops).tolist():
            pieces = [joined[a:b] for a, b in zip(cuts[first:stop], cuts[first + 1:stop + 1])]
            yield np.frombuffer(b"".join(map(self.__getitem__, pieces)), _IDS)
            first = stop + 1                                    # leaves out the break

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """The byte offset at which each token ends."""
        return np.cumsum(self.lengths[ids])

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        """The bytes from the first token to the last, each token put at its offset."""
        if not len(ids):
            return b""
        lengths = self.lengths[ids]
        begin = ends - lengths
        source = np.repeat(self.starts[ids] - begin, lengths) + np.arange(begin[0], ends[-1])
        return self.tokens[source].tobytes()


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec of a vocabulary file, loaded once for each Python process."""
    return Codec(path)


def in_parts(texts: Iterable[str]) -> Iterator[list[str]]:
    """Successive texts of about a million characters together, or a single longer one."""
    part, size = [], 0
    for t in texts:
        if part and size + len(t) > _BATCH_CHARS:
            yield part
            part, size = [], 0
        part.append(t)
        size += len(t)
    if part:
        yield part


def _encode(use: Codec, texts: Sequence[str]) -> pa.StructArray:
    found = list(use.encode(texts))
    return pa.StructArray.from_arrays(
        [pa.array([ids.tobytes() for ids in found], pa.binary()),
         pa.array([use.ends(ids).astype(_IDS).tobytes() for ids in found], pa.binary())], ["ids", "ends"])


def _decode(use: Codec, tokens: pa.StructArray) -> pa.Array:
    return pa.array([use.decode(np.frombuffer(ids.as_py(), _IDS), np.frombuffer(ends.as_py(), _IDS).astype(np.int64))
                     for ids, ends in zip(tokens.field("ids"), tokens.field("ends"))], pa.binary())


def _over_arrays(function: Callable[[Iterator[pa.Array]], Iterator[pa.Array]], returns: str,
                 column: str | Column) -> Column:
    function.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(function, returns)(F.col(column) if isinstance(column, str) else column)


def encoded(text: str | Column, vocabulary: str) -> Column:
    """A struct of a text's ``ids`` and their ``ends``, the byte offsets at which they end.

    Both are binary: little-endian unsigned numbers of 32 bits.
    ``vocabulary`` is the path of a file with a base64 token and its rank in each line.
    """
    def encode(batches):
        use = codec(vocabulary)
        for texts in batches:
            for part in in_parts(t.as_py() or "" for t in texts):
                yield _encode(use, part)

    return _over_arrays(encode, "ids binary, ends binary", text)


def decoded(tokens: Column, vocabulary: str) -> Column:
    """The bytes that ``encoded`` ids stand for."""
    def decode(batches):
        use = codec(vocabulary)
        for rows in batches:
            for first in range(0, len(rows), _DECODED_ROWS):
                yield _decode(use, rows[first:first + _DECODED_ROWS])

    return _over_arrays(decode, "binary", tokens)


def encoded_and_decoded(text: str | Column, vocabulary: str) -> Column:
    """A struct of a text's ``ids``, as in ``encoded``, and the bytes ``decoded`` from them.

    One Python process does both for a part of the texts at a time.  ``decoded`` after ``encoded``
    keeps two processes for each task, and sends all tokens from one to the other.
    """
    def encode_and_decode(batches):
        use = codec(vocabulary)
        for texts in batches:
            for part in in_parts(t.as_py() or "" for t in texts):
                tokens = _encode(use, part)
                yield pa.StructArray.from_arrays([tokens.field("ids"), _decode(use, tokens)], ["ids", "decoded"])

    return _over_arrays(encode_and_decode, "ids binary, decoded binary", text)


def token_count(tokens: Column) -> Column:
    return (F.octet_length(tokens["ids"]) / _IDS.itemsize).cast("long")
