"""Phrases whose words stand together more often than chance would have it.

Phrases are counted in two passes.  The first one summarises hashes of all
phrases: they are dealt to partitions by hash, and each partition keeps a
Misra-Gries summary, which takes one off every count when it is full.  With more
places than the partition's phrases divided by the least count, no phrase of
that count can be lost.  The second pass counts the survivors exactly, by their
text.  So neither the many rare phrases nor their texts are ever shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtally.llm.shared import held, in_small_batches
from flowtally.llm.textbatch import LOWER, chunks, mixed, span_hashes
from flowtally.sources.tables import read_table

SEGMENT_BYTES = 4 << 20
PLACES = 1 << 20
# Counts that travel in one row: large enough to cost little each, small enough for the JVM's heap.
SLICE = 2048
# Bits of the filter that the second pass tests hashes against: 32 MB at most.
FILTER_BITS = (16, 28)
BITMAP_BITS = 32_768
NO_LANGUAGE = "und"

BLANK, END, WORD = 0, 1, 2
# Class of every byte: blanks part words, line ends and . , ; : ! ? end a piece.
BYTE_CLASS = np.full(256, WORD, np.uint8)
BYTE_CLASS[list(b" \t")] = BLANK
BYTE_CLASS[list(b".,;:!?\n\v\f\r")] = END


def _segments(texts: pa.Array, overlap: int, limit: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, int]]:
    """(distinct words, word numbers, piece of each word, first new word) for about ``limit`` bytes at a time.

    Long texts are cut between words.  A part starts with the last ``overlap``
    words of the one before it, which are not new.
    """
    for _, _, data, offsets in chunks(texts, limit):
        start = new = 0
        while new < len(data):
            end = min(new + limit, len(data))
            while end < len(data) and BYTE_CLASS[data[end]] == WORD and end not in offsets:
                end += 1
            part = LOWER[data[start:end]]
            kind = BYTE_CLASS[part]
            fresh = np.ones(len(part) + 1, bool)
            np.not_equal(kind[1:], kind[:-1], out=fresh[1:len(part)])
            cuts = offsets[(offsets >= start) & (offsets <= end)] - start
            fresh[cuts] = True
            at = np.flatnonzero(fresh)
            first, last = at[:-1], at[1:]
            solid = kind[first] == WORD
            first, last = first[solid], last[solid]
            piece = np.searchsorted(np.flatnonzero(kind == END), first) + np.searchsorted(cuts, first, "right")
            ends = np.r_[0, np.cumsum(last - first)]
            words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), [
                None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(part[kind == WORD])]).dictionary_encode()
            yield words.dictionary, words.indices.to_numpy().astype(np.int64), piece, int(np.searchsorted(first, new - start))
            start, new = (start + int(first[-overlap]) if 0 < overlap <= len(first) else end if not overlap else start), end


def _phrases(numbers: np.ndarray, piece: np.ndarray, new: int, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, place of the last word, count) of the distinct phrases of each length."""
    codes = numbers
    n_words = int(numbers.max(initial=0)) + 1
    for length in range(1, longest + 1):
        at = np.arange(length - 1, len(numbers))
        at = at[piece[at] == piece[at - length + 1]]
        keys = numbers[at] if length == 1 else codes[at - 1] * n_words + numbers[at]
        found, distinct = pd.factorize(keys)
        codes = np.zeros(len(numbers), np.int64)
        codes[at] = found
        place = np.zeros(len(distinct), np.int64)
        place[found[::-1]] = at[::-1]
        count = np.bincount(found[at >= new], minlength=len(distinct))
        yield length, place[count > 0], count[count > 0]


def _hashes(words: pa.Array, numbers: np.ndarray, place: np.ndarray, length: int, seed: int) -> np.ndarray:
    """A 64-bit hash of each phrase, the same in every task."""
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    of_word = span_hashes(data, offsets[:-1], offsets[1:])
    out = np.full(len(place), seed, np.uint64)
    for i in range(length - 1, -1, -1):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + of_word[numbers[place - i]])
    return out


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, int, pa.Array]]:
    """(language, its hash seed, its texts)."""
    for lang in batch["lang"].unique().to_pylist():
        name = np.frombuffer(lang.encode() or b"\0", np.uint8)
        seed = int(span_hashes(name, np.array([0]), np.array([len(name)]))[0])
        yield lang, seed, batch["text"].filter(pc.equal(batch["lang"], lang))


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every key once, with the sum of its counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


class Summary:
    """Misra-Gries counts of a stream of keys in about ``places`` places.

    A count is too small by at most ``lost``, which stays under ``least``: a
    summary that could lose more grows instead.
    """

    def __init__(self, least: int, places: int = PLACES):
        self.least, self.places, self.lost = least, places, 0
        self.keys, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.n_waiting = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.n_waiting += len(keys)
        if self.n_waiting > self.places // 2:
            self.settle()

    def settle(self) -> None:
        self.keys, self.counts = merged(np.concatenate([self.keys, *(k for k, _ in self.waiting)]),
                                        np.concatenate([self.counts, *(c for _, c in self.waiting)]))
        self.waiting, self.n_waiting = [], 0
        while len(self.keys) > self.places and self.lost + 1 < self.least:
            self.lost += 1
            left = self.counts > 1
            self.keys, self.counts = self.keys[left], self.counts[left] - 1

    def frequent(self) -> np.ndarray:
        """Keys that may have the least count, among them all that have it."""
        self.settle()
        return self.keys[self.counts + self.lost >= self.least]


def _hash_counts(longest: int, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of phrases by hash.  Each row holds some of one of ``parts`` equal ranges of hashes, as two arrays."""
    first = np.array([(i << 64) // parts - (1 << 63) for i in range(parts)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0

        def emptied() -> Iterator[pa.RecordBatch]:
            keys, counts = merged(*(np.concatenate(x) for x in zip(*waiting)))
            waiting.clear()
            cuts = [*np.searchsorted(keys, first), len(keys)]
            slices = [(i, k, min(k + SLICE, b)) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) for k in range(a, b, SLICE)]
            for s in range(0, len(slices), 64):
                part, *data = zip(*((i, keys[a:b].tobytes(), counts[a:b].astype(np.int32).tobytes())
                                    for i, a, b in slices[s:s + 64]))
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), *(pa.array(x, pa.binary()) for x in data)],
                                                 ["part", "keys", "counts"])

        for batch in batches:
            for _, seed, texts in _by_language(batch):
                for words, numbers, piece, new in _segments(texts, longest - 1, SEGMENT_BYTES):
                    for length, place, count in _phrases(numbers, piece, new, longest):
                        waiting.append((_hashes(words, numbers, place, length, seed).view(np.int64), count))
                        n += len(place)
                        if n > PLACES:
                            yield from emptied()
                            n = 0
        if n:
            yield from emptied()

    return run


def _summaries(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = Summary(least)
        for batch in batches:
            for keys, counts in zip(batch["keys"], batch["counts"]):
                summary.add(np.frombuffer(keys.as_buffer(), np.int64), np.frombuffer(counts.as_buffer(), np.int32).astype(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(summary.frequent())], ["key"])

    return run


def _exact_counts(longest: int, passes: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    low = np.uint64(len(passes) * 8 - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, seed, texts in _by_language(batch):
                for words, numbers, piece, new in _segments(texts, longest - 1, SEGMENT_BYTES):
                    names = ["lang", "words", "phrase", "n"]
                    yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([0], pa.int32()), pa.array([""]),
                                                      pa.array([len(numbers) - new])], names)
                    for length, place, count in _phrases(numbers, piece, new, longest):
                        bit = _hashes(words, numbers, place, length, seed) & low
                        ok = (passes[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                        place, count = place[ok], count[ok]
                        parts = [words.take(pa.array(numbers[place - i])) for i in range(length - 1, -1, -1)]
                        text = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())).cast(pa.large_string())
                        yield pa.RecordBatch.from_arrays([
                            pa.repeat(pa.scalar(lang), len(place)), pa.array(np.full(len(place), length, np.int32)),
                            text.cast(pa.string()), pa.array(count)], names)

    return run


def _filter_bits(keys: DataFrame) -> np.ndarray:
    """A filter that every key passes, as bytes; its size is bounded by FILTER_BITS."""
    width = min(max(int(keys.count() * 16).bit_length(), FILTER_BITS[0]), FILTER_BITS[1])
    bit = F.col("key").bitwiseAND((1 << width) - 1)
    rows = keys.select(F.floor(bit / BITMAP_BITS).cast("int").alias("part"), (bit % BITMAP_BITS).alias("bit")).groupBy(
        "part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    out = np.zeros((1 << width) // 8, np.uint8)
    for part, bits in rows.toLocalIterator():
        out[part * BITMAP_BITS // 8:][:len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10, text_col: str = "text",
                     lang_col: str = "lang") -> DataFrame:
    """(lang, words, phrase, n): all phrases of up to ``longest`` words that occur ``least`` times in a language.

    Capital letters A-Z count as small ones.  Phrases lie within a piece between
    line ends and the marks . , ; : ! ? and their occurrences may overlap.  One
    more row per language, with 0 words and an empty phrase, counts all words.
    Null texts are empty, a null language is ``und``, and repeated rows count
    each time.  Long texts are read in parts.  An empty table gives no rows.
    """
    texts = in_small_batches(docs).select(F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"),
                                          F.col(text_col).alias("text"))
    # Every second byte begins a word at most.
    most = longest * (docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) / 2
    parts = 1 + int(most / (PLACES * least))
    keys = held(texts.mapInArrow(_hash_counts(longest, parts), "part int, keys binary, counts binary")
                .repartitionById(parts, "part").mapInArrow(_summaries(least), "key long"))
    counted = texts.mapInArrow(_exact_counts(longest, _filter_bits(keys)), "lang string, words int, phrase string, n long")
    return counted.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).where(
        (F.col("n") >= least) | (F.col("words") == 0))


def _shorter(phrase: str, words: str) -> str:
    """SQL for the phrases of two words or more inside a longer one."""
    return (f"flatten(transform(sequence(2, {words} - 1), k -> transform(sequence(1, {words} - k + 1), "
            f"i -> array_join(slice(split({phrase}, ' '), i, k), ' '))))")


def collocations(phrases: DataFrame) -> DataFrame:
    """Score the phrases of two words or more from :func:`frequent_phrases`.

    Cut in two, a phrase that occurs ``a`` times and its parts ``l`` and ``r``
    times score a million times a*a / (l*r), rounded down; the cut of lowest
    score counts, of equals the first.  Phrases that are part of a longer one in
    at least half of their occurrences are left out.  Returns (lang, phrase, a,
    l, r, n, score), ``n`` being the words of the language.
    """
    counts = phrases.where("words > 0").select("lang", "phrase", "n")
    longer = (phrases.where("words > 2").select("lang", F.explode(F.expr(_shorter("phrase", "words"))).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("inside")))
    found = (phrases.where("words > 1").withColumnRenamed("n", "a").join(longer, ["lang", "phrase"], "left")
             .where("inside is null or 2 * inside < a"))
    cut = found.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cut = cut.withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
    cut = cut.withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    for side, count in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    a, left, right = (f"cast({c} as decimal(15, 0))" for c in "alr")
    score = F.expr(f"(cast(1000000 as decimal(7, 0)) * {a} * {a}) div ({left} * {right})")
    best = (cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    totals = phrases.where("words = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_phrases(spark: SparkSession, data_dir: str, most: int = 2000) -> DataFrame:
    """The best phrases of two or three words per language of the documents, ranked."""
    scored = collocations(held(frequent_phrases(read_table(spark, data_dir, "documents"))))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
