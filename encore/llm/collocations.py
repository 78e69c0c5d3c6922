"""Phrases whose words occur together far more often than apart, found by prefix-free parsing.

Texts are lower-cased (A-Z) and cut at punctuation and line ends; phrases never cross such a cut. Words
too rare for any phrase cut them as well. The runs of words in between are parsed into chunks: in a
long run a chunk ends where a hash of two neighbouring words says so, wherever that is in a text, so
that equal passages give equal chunks. Each chunk also holds the first words of the next one, but a
phrase counts only in the chunk in which it starts. Phrases are then counted inside distinct chunks,
weighted by how often the chunk occurs.

Phrases of three and more words are counted only where all pairs inside them are frequent. Frequent
words and pairs are marked in bit fields of fixed size. Two of them may share a bit, which lets some
through that the exact count then drops; none is lost.

Null texts have no words and a null language is `und`. Empty tables give no phrases.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.tidy import frees_shuffles
from encore.session import scratch_dir

LONGEST = 4
# One in so many word pairs ends a chunk.
CHUNK_WORDS = 16
FIELD_BITS = 27
CUT = re.compile(rb"[.,;:!?\n\x0b\x0c\r]+")
# Lower-cases A-Z and turns the cuts into spaces.
UNCUT = bytes(32 if CUT.match(bytes([byte])) else byte for byte in range(256)).lower()
# Texts parsed and phrases held at once in a task.
TEXTS_AT_ONCE = 500
PHRASES_HELD = 400_000
# The phrase that carries the number of all words of a language.
ALL_WORDS = b""


def parse_text(text: str | None, known: dict[bytes, int]) -> Iterator[tuple[bytes, int]]:
    """(chunk, number of words that start in it) for the runs of known words in a text."""
    words = CUT.sub(b" . ", (text or "").encode().lower()).split()
    for run in b" ".join([word if known[word] else b"." for word in words]).split(b"."):
        run = run.strip()
        n = run.count(b" ") + 1
        if 1 < n <= CHUNK_WORDS:
            yield run, n
        elif n > 1:
            words = run.split()
            pairs = zip(words, words[1:])
            ends = [i for i, (a, b) in enumerate(pairs, 1) if crc32(b, crc32(a)) % CHUNK_WORDS == 0]
            for start, end in zip((0, *ends), (*ends, n)):
                yield b" ".join(words[start:end + LONGEST - 1]), end - start


def text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    for batch in batches:
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            yield list(zip(*map(pa.Array.to_pylist, batch.slice(at, TEXTS_AT_ONCE))))


def parse_chunks(texts: DataFrame, known_words: BitField) -> DataFrame:
    """(lang, chunk, starts, weight) of each distinct chunk of `texts` (lang, text)."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, KnownWords] = {}
        for batch in text_batches(batches):
            for lang in {lang for lang, _ in batch} - known.keys():
                known[lang] = KnownWords(known_words.test(lang))
            found = Counter((lang, *chunk) for lang, text in batch
                            for chunk in parse_text(text, known[lang]))
            langs, chunks, starts = zip(*found) if found else ((),) * 3
            yield pa.record_batch([pa.array(langs, pa.string()), pa.array(chunks, pa.string()),
                                   pa.array(starts, pa.int32()), pa.array(found.values(), pa.int64())],
                                  ["lang", "chunk", "starts", "weight"])

    rows = texts.mapInArrow(parse, "lang string, chunk string, starts int, weight bigint")
    return rows.groupBy("lang", "chunk", "starts").agg(F.sum("weight").alias("weight"))


class BitField:
    """Marks of phrases by hash, the same in Spark's expressions and in tasks."""

    def __init__(self, phrases: DataFrame):
        place = F.xxhash64("lang", "phrase").bitwiseAND(F.lit((1 << FIELD_BITS) - 1))
        marks = (phrases.select(F.shiftright(place, 6).alias("at"),
                                F.expr(f"shiftleft(1L, cast({(1 << 6) - 1} & xxhash64(lang, phrase) as int))")
                                .alias("bit"))
                 .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
        field = np.zeros(1 << (FIELD_BITS - 6), "<i8")
        field[marks["at"].to_numpy()] = marks["bits"].to_numpy()
        self.field = phrases.sparkSession.sparkContext.broadcast(field.tobytes())

    def test(self, lang: str) -> Callable[[bytes], int]:
        """A function that tells whether a phrase of `lang` may be marked."""
        field, low = self.field.value, (1 << FIELD_BITS) - 1
        seed = xxhash.xxh64_intdigest(lang.encode(), 42)

        def marked(phrase: bytes) -> int:
            place = xxhash.xxh64_intdigest(phrase, seed) & low
            return field[place >> 3] >> (place & 7) & 1

        return marked


class KnownWords(dict):
    """Whether a word is marked, remembered for as many words as a task may hold."""

    def __init__(self, marked: Callable[[bytes], int]):
        self.marked = marked

    def __missing__(self, word: bytes) -> int:
        if len(self) > PHRASES_HELD:
            self.clear()
        self[word] = found = self.marked(word)
        return found


def held_rows(held: dict[str, Counter]) -> pa.RecordBatch:
    langs = [lang for lang, counts in held.items() for _ in range(len(counts))]
    return pa.record_batch(
        [pa.array(langs, pa.string()),
         pa.array([phrase for counts in held.values() for phrase in counts], pa.string()),
         pa.array([n for counts in held.values() for n in counts.values()], pa.int64())],
        ["lang", "phrase", "f"])


def count_words(texts: DataFrame) -> DataFrame:
    """(lang, phrase, f) of each word, and of `ALL_WORDS`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = defaultdict(Counter)
        for batch in text_batches(batches):
            for lang, text in batch:
                words = (text or "").encode().translate(UNCUT).split()
                held[lang].update(words)
                held[lang][ALL_WORDS] += len(words)
            if sum(map(len, held.values())) > PHRASES_HELD:
                yield held_rows(held)
                held.clear()
        yield held_rows(held)

    return (texts.mapInArrow(count, "lang string, phrase string, f bigint")
            .groupBy("lang", "phrase").agg(F.sum("f").alias("f")))


def count_phrases(chunks: DataFrame, pick: Callable[[str], Callable[[list[bytes], int], list[bytes]]]
                  ) -> DataFrame:
    """(lang, phrase, f) for the phrases that `pick(lang)` chooses from a chunk's words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = defaultdict(Counter)
        choose = {}
        for batch in batches:
            for lang, chunk, starts, weight in zip(*map(pa.Array.to_pylist, batch)):
                if lang not in choose:
                    choose[lang] = pick(lang)
                phrases = choose[lang](chunk.encode().split(b" "), starts)
                if weight == 1:
                    held[lang].update(phrases)
                else:
                    for phrase in phrases:
                        held[lang][phrase] += weight
            if sum(map(len, held.values())) > PHRASES_HELD:
                yield held_rows(held)
                held.clear()
        yield held_rows(held)

    return (chunks.select("lang", "chunk", "starts", "weight")
            .mapInArrow(count, "lang string, phrase string, f bigint")
            .groupBy("lang", "phrase").agg(F.sum("f").alias("f")))


def longer_phrases(pairs: BitField) -> Callable[[str], Callable[[list[bytes], int], list[bytes]]]:
    """Chooses phrases of three words and more whose pairs are all marked."""

    def pick(lang: str):
        marked = pairs.test(lang)

        def longer(words: list[bytes], starts: int) -> list[bytes]:
            joined = [marked(a + b" " + b) for a, b in zip(words, words[1:])]
            found = []
            for i, ahead in enumerate(joined[:starts]):
                size = 2
                while ahead and size < LONGEST and i + size - 1 < len(joined) and joined[i + size - 1]:
                    size += 1
                    found.append(b" ".join(words[i:i + size]))
            return found

        return longer

    return pick


def words_of(phrase: str, start: str, size: str) -> str:
    return f"array_join(slice(split({phrase}, ' '), {start}, {size}), ' ')"


def score_phrases(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of each phrase of several words at its weakest cut."""
    cuts = (phrases.filter("size > 1")
            .select("lang", "phrase", F.col("f").alias("a"), "size",
                    F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
            .withColumn("first", F.expr(words_of("phrase", "1", "k")))
            .withColumn("rest", F.expr(words_of("phrase", "k + 1", "size - k"))))
    first = phrases.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    rest = phrases.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    # Counts times two million may pass 64 bits; whole-number division of decimals is exact.
    score = F.expr("cast(a as decimal(38, 0)) * 2000000BD div (l + r)")
    scored = (cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"])
              .withColumn("score", score))
    return (scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def part_counts(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, longer): the highest count of a longer phrase that holds the phrase."""
    inner = F.explode(F.expr(
        "flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), "
        f"i -> {words_of('phrase', 'i', 'n')})))"))
    return (phrases.filter("size > 2").select("lang", inner.alias("phrase"), "f")
            .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))


@frees_shuffles
def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The `top` phrases of 2 to 4 words of each language: lang, rank, phrase, a, l, r, n, score.

    `a` counts the phrase, `l` and `r` its two parts at the weakest cut and `n` all words of the
    language. A phrase is left out if a longer one that holds it occurs `covered` percent as often.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    frequent = (F.col("f") >= least) | (F.col("phrase") == ALL_WORDS.decode())
    counted = count_words(texts).filter(frequent).checkpoint()
    words = counted.filter(F.col("phrase") != ALL_WORDS.decode())
    path = f"{scratch_dir(spark, 'collocations')}/chunks"
    parse_chunks(texts, BitField(words)).write.parquet(path)
    chunks = spark.read.parquet(path)
    pairs = count_phrases(chunks, lambda lang: lambda words, starts: [
        a + b" " + b for a, b in zip(words[:starts], words[1:])]).filter(frequent).checkpoint()
    longer = count_phrases(chunks, longer_phrases(BitField(pairs))).filter(frequent).checkpoint()
    phrases = words.unionAll(pairs).unionAll(longer).withColumn("size", F.size(F.split("phrase", " ")))

    kept = (score_phrases(phrases).join(part_counts(phrases), ["lang", "phrase"], "left")
            .filter(f"longer is null or cast(longer as decimal(38, 0)) * 100 < a * {covered}BD"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    totals = counted.filter(F.col("phrase") == ALL_WORDS.decode()).select("lang", F.col("f").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
