"""Byte-level BPE encoding and decoding.

A text is split by a pattern and every piece is merged on its own. A segment tree over the
piece's byte positions holds, for each symbol start, the rank of joining that symbol with the
next one. The root is the leftmost pair of lowest rank, so a merge costs three logarithmic
updates and a piece of any length stays within n log n steps.

Null and empty texts encode to no ids, and no ids decode to no bytes.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.llm.worker_state import in_use

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
NO_PAIR = 1 << 62
# Children of a node of the segment tree.
FANOUT = 16
# A word with the white space character before it, or the white space before that. `re` also takes the
# four separators from U+001C for white space; `SPLIT_PATTERN` does not.
WORD = re.compile(r"[^\S\x1c-\x1f]?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])")
# A worker remembers the ids of short words, up to so many bytes in all.
LONGEST_REMEMBERED = 40
REMEMBERED_BYTES = 96 << 20
ENTRY_BYTES = 180


def read_ranks(path: str) -> bytes:
    """The rank file's text, to be handed to `encode` and `decode`."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    pairs = (line.split() for line in rank_file.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> Sequence[int]:
    """Ids of one piece: lowest-ranked pair first, leftmost among equals."""
    n = len(piece)
    whole = ranks.get(piece)
    if whole is not None:
        return (whole,)
    pairs = [ranks.get(piece[i:i + 2]) for i in range(n)]
    pairs[-1] = None
    leaves = [NO_PAIR if rank is None else rank * n + i for i, rank in enumerate(pairs)]
    # Each node above the leaves is the least of its FANOUT children; up to that many need none.
    levels = [leaves]
    while len(levels[-1]) > FANOUT:
        below = levels[-1]
        levels.append([min(below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
    top, inner = levels[-1], list(zip(levels, levels[1:]))
    end = list(range(1, n + 1))
    before = list(range(-1, n))

    def update(start: int) -> None:
        for below, above in inner:
            start //= FANOUT
            above[start] = min(below[start * FANOUT:(start + 1) * FANOUT])

    rank_of = ranks.get
    while (least := min(top)) != NO_PAIR:
        start = least % n
        absorbed = end[start]
        stop = end[start] = end[absorbed]
        before[stop] = start
        leaves[absorbed] = leaves[start] = NO_PAIR
        if stop < n:
            rank = rank_of(piece[start:end[stop]])
            if rank is not None:
                leaves[start] = rank * n + start
        left = before[start]
        if left >= 0:
            rank = rank_of(piece[left:stop])
            leaves[left] = NO_PAIR if rank is None else rank * n + left
        if inner:
            update(absorbed)
            update(start)
            update(max(left, 0))

    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start:end[start]]])
        start = end[start]
    return ids


class WordIds(dict):
    """Ids of words as bytes of int32, remembered up to a number of bytes.

    When half of that is full, words that were not asked for since the last time are forgotten.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode
        self.held = 0
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode(word)
        if len(word) <= LONGEST_REMEMBERED:
            self.held += ENTRY_BYTES + len(word) + len(ids)
            if self.held > REMEMBERED_BYTES // 2:
                self.older, self.held = dict(self), 0
                self.clear()
            self[word] = ids
        return ids


class Encoder:
    """Encodes texts under one rank file and split pattern."""

    def __init__(self, rank_file: bytes, pattern: str):
        self.ranks = parse_ranks(rank_file)
        self.pieces = regex.compile(pattern)
        self.known_pieces = WordIds(self.encode_piece)
        self.known_words = WordIds(self.encode_word)
        self.plain = pattern == SPLIT_PATTERN

    def encode_piece(self, piece: str) -> bytes:
        return array("i", merge_piece(piece.encode(), self.ranks)).tobytes()

    def encode_word(self, word: str) -> bytes:
        letters = word[1:] if word[0] == " " else word
        if letters.isascii() and letters.isalpha():
            return self.encode_piece(word)
        return b"".join(map(self.known_pieces.__getitem__, self.pieces.findall(word)))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text.

        No piece of `SPLIT_PATTERN` crosses the bounds of `WORD`, so a text is cut there and the ids
        of whole words are remembered.
        """
        if self.plain:
            ids = map(self.known_words.__getitem__, WORD.findall(text))
        else:
            ids = map(self.known_pieces.__getitem__, self.pieces.findall(text))
        return np.frombuffer(b"".join(ids), np.int32)


@lru_cache(maxsize=2)
def encoder(rank_file: bytes, pattern: str) -> Encoder:
    return Encoder(rank_file, pattern)


class Decoder:
    """The bytes of every token, one after another."""

    def __init__(self, rank_file: bytes):
        tokens = {rank: token for token, rank in parse_ranks(rank_file).items()}
        ordered = [tokens.get(rank, b"") for rank in range(max(tokens) + 1)]
        self.known = np.array([rank in tokens for rank in range(len(ordered))])
        self.sizes = np.array([len(token) for token in ordered])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(ordered), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) and (ids.min() < 0 or ids.max() >= len(self.known) or not self.known[ids].all()):
            raise ValueError("token id outside the vocabulary")
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        shift = np.repeat(self.starts[ids] - ends + sizes, sizes)
        return self.data[shift + np.arange(len(shift))].tobytes()


@lru_cache(maxsize=2)
def decoder(rank_file: bytes) -> Decoder:
    return Decoder(rank_file)


def forget() -> None:
    """Frees the vocabularies and words that a worker remembers."""
    for remembered in (encoder, decoder, parse_ranks):
        remembered.cache_clear()


def id_lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *rows]))


def encode(text: Column, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of each text as array<int>."""

    @F.arrow_udf("array<int>")
    def encode_batch(texts: pa.Array) -> pa.Array:
        in_use(forget)
        known = encoder(rank_file, pattern)
        return id_lists([known.encode(text.as_py() or "") for text in texts])

    return encode_batch(text)


def decode(ids: Column, rank_file: bytes) -> Column:
    """The bytes that token ids stand for. An id outside the vocabulary is an error."""

    @F.arrow_udf("binary")
    def decode_batch(batch: pa.Array) -> pa.Array:
        in_use(forget)
        known = decoder(rank_file)
        rows = (row.values.to_numpy() if row.is_valid else np.empty(0, np.int32) for row in batch)
        return pa.array([known.decode(row) for row in rows], pa.binary())

    return decode_batch(ids)


def encode_and_decode(text: Column, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """struct<ids array<int>, decoded binary>: a text's ids and what they stand for, in one pass."""

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def code_batch(texts: pa.Array) -> pa.Array:
        in_use(forget)
        known, back = encoder(rank_file, pattern), decoder(rank_file)
        rows = [known.encode(text.as_py() or "") for text in texts]
        return pa.StructArray.from_arrays(
            [id_lists(rows), pa.array(map(back.decode, rows), pa.binary())], ["ids", "decoded"])

    return code_batch(text)
