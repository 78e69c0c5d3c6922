"""Token counts of texts under a BPE vocabulary with word ends.

A piece begins as one symbol per byte. A heap holds the adjacent pairs by rank and position, a
linked list the symbols that are left. Each merge takes one symbol away, so the count is the
number of bytes less the number of merges, and no ids are put out.

Null and empty texts count 0 tokens. The vocabulary's special strings count one token each.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.llm.worker_state import in_use

# Pieces whose count a worker remembers; others are merged again.
REMEMBERED_PIECES = 1 << 18
# Letters that the tokenizer lowers by themselves: sigma wherever it stands in a word, and two
# that Python's tables may not know yet.
LOWERED_ALONE = {"\u03a3": "\u03c3", "\ua7cb": "\u0264", "\ua7dc": "\u019b"}


def read_vocabulary(path: str) -> str:
    """The tokenizer file's text, to be handed to `count_tokens`."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for the letters from U+0100 on.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(byte if byte in shown else next(hidden)) for byte in range(256)]


class TokenCounter:
    """Counts the tokens of texts for one tokenizer file."""

    def __init__(self, vocabulary: str):
        rules = json.loads(vocabulary)
        model = rules["model"]
        ids = model["vocab"]
        word_end = model["end_of_word_suffix"] or ""
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[ids[left], ids[right]] = rank, ids[left + right]
        letters = byte_letters()
        self.inner = [ids[letter] for letter in letters]
        self.last = [ids[letter + word_end] for letter in letters]
        split = rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(split)
        special = sorted((t["content"] for t in rules["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.count_piece = lru_cache(maxsize=REMEMBERED_PIECES)(self.merge_piece)
        self.count_word = lru_cache(maxsize=REMEMBERED_PIECES)(self.count_span)

    def merge_piece(self, piece: str) -> int:
        data = piece.encode()
        n = len(data)
        symbol = [self.inner[byte] for byte in data]
        symbol[-1] = self.last[data[-1]]
        after = list(range(1, n + 1))
        before = list(range(-1, n))
        merges = self.merges
        heap = [(*merges[pair], i) for i, pair in enumerate(zip(symbol, symbol[1:]))
                if pair in merges]
        heap = [(rank, i, merged) for rank, merged, i in heap]
        heapq.heapify(heap)
        count = n
        while heap:
            rank, i, merged = heapq.heappop(heap)
            j = after[i]
            if j >= n or merges.get((symbol[i], symbol[j])) != (rank, merged):
                continue  # one of the two symbols has changed since the pair was pushed
            count -= 1
            symbol[i], symbol[j] = merged, -1
            after[i] = after[j]
            before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n and (symbol[left], symbol[right]) in merges:
                    rank, merged = merges[symbol[left], symbol[right]]
                    heapq.heappush(heap, (rank, left, merged))
        return count

    def count_span(self, text: str) -> int:
        return sum(map(self.count_piece, self.pieces.findall(text)))

    def count(self, text: str) -> int:
        parts = self.special.split(text)
        total = len(parts) - 1
        for part in parts:
            plain = unicodedata.normalize("NFC", part)
            for letter, small in LOWERED_ALONE.items():
                plain = plain.replace(letter, small)
            # No piece holds white space, so whole words can be remembered.
            total += sum(map(self.count_word, plain.lower().replace("\n", " ").split(" ")))
        return total


@lru_cache(maxsize=2)
def token_counter(vocabulary: str) -> TokenCounter:
    return TokenCounter(vocabulary)


def count_tokens(text: Column, vocabulary: str) -> Column:
    """Number of tokens of each text as bigint."""

    @F.arrow_udf("bigint")
    def count_batch(texts: pa.Array) -> pa.Array:
        in_use(token_counter.cache_clear)
        count = token_counter(vocabulary).count
        return pa.array([count(value.as_py() or "") for value in texts], pa.int64())

    return count_batch(text)
