"""Finding benchmark items in documents by greedy string tiling.

Windows of five words that a document shares with an item are the seeds.
Seeds that continue each other form matches.  The longest match is marked
first and its words are used up; what is left of the others competes for the
rest.  The marked tiles may stand in any order, so an item is found although
its passages were moved around.  A document is contaminated when its tiles
cover enough of the item.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.shared import WORD, in_small_batches
from flowtally.llm.textbatch import LOWER, chunks, span_hashes, tokens, window_hashes
from flowtally.sources.tables import read_table

SEED_WORDS = 5
COVERAGE = 0.8
# Words of items that one pass over the documents looks for.  Their seeds,
# some 50 bytes each, are sent to every task.
PASS_WORDS = 1_000_000
# Stand for the missing word beside the first and last window of a text or item.
TEXT_EDGE, ITEM_EDGE = np.uint64(1), np.uint64(2)


def _word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for first, _, data, offsets in chunks(texts):
        data = LOWER[data]
        starts, ends, row = tokens(data, offsets)
        yield first, span_hashes(data, starts, ends), row


class Neighbours:
    """Windows of the items, found by window and by the word on one side of them."""

    def __init__(self, window: np.ndarray, word: np.ndarray, item: np.ndarray, place: np.ndarray):
        self.words, rank = np.unique(word, return_inverse=True)
        code = window * len(self.words) + rank
        order = np.argsort(code, kind="stable")
        self.code, self.item, self.place = code[order], item[order].astype(np.int32), place[order].astype(np.int32)

    def unlike(self, window: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(index, item, place) of the items' copies of each window that have another word beside them."""
        first = window * len(self.words)
        rank = np.searchsorted(self.words, word)
        same = self.words[np.minimum(rank, len(self.words) - 1)] == word
        low, high = np.searchsorted(self.code, first), np.searchsorted(self.code, first + len(self.words))
        cut = np.where(same, np.searchsorted(self.code, first + rank), high)
        on = np.where(same, np.searchsorted(self.code, first + rank, "right"), high)
        begin, count = np.r_[low, on], np.r_[cut - low, high - on]
        seed = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(np.tile(np.arange(len(window)), 2), count), self.item[seed], self.place[seed]


class Seeds:
    """All windows of ``width`` words of some items.

    An item shorter than that has one window, the whole item.
    """

    def __init__(self, texts: list[str], width: int):
        parts, self.words = [], np.zeros(len(texts), np.int64)
        for first, hashes, row in _word_hashes(pa.array(texts, pa.string())):
            self.words[first:] += np.bincount(row, minlength=len(texts) - first)[:len(texts) - first]
            lengths = self.words[row + first]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            for size in np.unique(np.minimum(lengths, width)).tolist():
                window = window_hashes(hashes, size)
                at = np.arange(len(window))
                at = at[(np.minimum(lengths[at], width) == size) & (place[at] + size <= lengths[at])]
                parts.append((np.full(len(at), size), window[at], *_beside(hashes, row, at, size, ITEM_EDGE),
                              row[at] + first, place[at]))
        sizes, window, before, after, item, place = (np.concatenate(x) for x in zip(*parts))
        self.tables = {}
        for size in np.unique(sizes).tolist():
            of = sizes == size
            known, rank = np.unique(window[of], return_inverse=True)
            self.tables[size] = (known, Neighbours(rank, before[of], item[of], place[of]),
                                 Neighbours(rank, after[of], item[of], place[of]))

    def matches(self, hashes: np.ndarray, row: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For every window size, the longest runs of words that texts and items share.

        The rows of the array are item, first word in the text, place in the
        item and length.  A match begins where the words before two equal
        windows differ and ends where those after them do, so a phrase repeated
        on both sides costs one entry for each way to align it, not one for
        each pair of its copies.
        """
        for size, (known, before, after) in self.tables.items():
            window = window_hashes(hashes, size)
            rank = np.searchsorted(known, window)
            at = np.flatnonzero(known[np.minimum(rank, len(known) - 1)] == window)
            at = at[row[at] == row[at + size - 1]]
            ends = []
            for table, word in zip((before, after), _beside(hashes, row, at, size, TEXT_EDGE)):
                i, item, place = table.unlike(rank[at], word)
                order = np.lexsort((at[i], at[i] - place, item))
                ends.append((item[order], at[i][order], place[order]))
            (item, begin, place), (_, end, _) = ends
            yield size, np.array([item, begin, place, end - begin + size])


def _beside(hashes: np.ndarray, row: np.ndarray, at: np.ndarray, size: int,
            edge: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """The words before and after the windows at ``at``, ``edge`` where the text begins or ends."""
    last = np.minimum(at + size, len(row) - 1)
    return (np.where((at > 0) & (row[at - 1] == row[at]), hashes[at - 1], edge),
            np.where((at + size < len(row)) & (row[last] == row[at]), hashes[last], edge))


def tiles(word: np.ndarray, place: np.ndarray, length: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """(word, place, length) of the tiles that greedy string tiling marks.

    ``word`` and ``place`` are where the matches begin in the text and in the
    item.  Longer matches are marked first, then those further to the left; a
    match that has lost words to a tile is cut and tried again while ``size``
    words are left.
    """
    first = int(word.min())
    used_words = np.zeros(int((word + length).max()) - first, bool)
    used_places = np.zeros(int((place + length).max()), bool)
    queue = list(zip((-length).tolist(), word.tolist(), place.tolist()))
    heapq.heapify(queue)
    marked, free = [], len(used_places)
    while queue and free >= size:
        n, w, p = heapq.heappop(queue)
        words, places = used_words[w - first:w - first - n], used_places[p:p - n]
        used = words | places
        if not used.any():
            marked.append((w, p, -n))
            words[:] = places[:] = True
            free += n
            continue
        edge = np.flatnonzero(np.diff(np.r_[True, used, True])).reshape(-1, 2)
        for start, end in edge[edge[:, 1] - edge[:, 0] >= size].tolist():
            heapq.heappush(queue, (start - end, w + start, p + start))
    return marked


def _search(seeds: Seeds, names: pa.Array, coverage: float):
    def covered(texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        for first, hashes, row in _word_hashes(texts):
            for size, match in seeds.matches(hashes, row):
                if not match.shape[1]:
                    continue
                both = row[match[1]] * len(names) + match[0]
                order = np.argsort(both, kind="stable")
                for part in np.split(order, np.flatnonzero(np.diff(both[order])) + 1):
                    item, word, place, length = match[:, part]
                    needed = coverage * seeds.words[item[0]]
                    if length.sum() < needed:
                        continue
                    marked = tiles(word, place, length, size)
                    matched = sum(n for _, _, n in marked)
                    if matched >= needed:
                        yield first + row[word[0]], item[0], seeds.words[item[0]], matched, len(marked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array(list(covered(batch["text"])), np.int64).reshape(-1, 5)
            rows, items, words, matched, count = found.T
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(rows)), names.take(pa.array(items)), pa.array(words), pa.array(matched),
                 pa.array(count), pa.array(matched / np.maximum(words, 1))],
                ["id", "item_id", "item_words", "matched_words", "tiles", "coverage"])

    return run


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", seed_words: int = SEED_WORDS, coverage: float = COVERAGE,
                 pass_words: int = PASS_WORDS) -> DataFrame:
    """One row for every document and item where the tiles cover the item.

    Returns (id, item_id, item_words, matched_words, tiles, coverage), with
    ``coverage`` the share of the item's words that lie in tiles.  Words end at
    whitespace, and A-Z are lower-cased.  Items without words or id, and null
    or empty documents, match nothing; repeated rows are reported each.

    Items are looked for in groups of about ``pass_words`` words, one pass over
    the documents each, so what a task must hold has a fixed bound.
    """
    words = F.regexp_count("text", F.lit(WORD))
    items = (items.select(F.col(item_col).alias("item_id"), F.col(text_col).alias("text"))
             .where(F.col("item_id").isNotNull() & (words > 0)).distinct())
    passes = 1 + (items.agg(F.sum(words)).first()[0] or 0) // pass_words
    rows = in_small_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kinds = {f.name: f.dataType.simpleString() for f in [rows.schema["id"], items.schema["item_id"]]}
    schema = (f"id {kinds['id']}, item_id {kinds['item_id']}, item_words long, matched_words long, tiles long, "
              "coverage double")
    found = None
    for part in range(passes):
        group = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == part).toArrow()
        if not group.num_rows:
            continue
        seeds = Seeds(group["text"].to_pylist(), seed_words)
        hits = rows.mapInArrow(_search(seeds, group["item_id"].combine_chunks(), coverage), schema)
        found = hits if found is None else found.unionByName(hits)
    return docs.sparkSession.createDataFrame([], schema) if found is None else found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it."""
    docs, items = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return contaminated(docs, items).withColumnRenamed("id", "doc_id")
