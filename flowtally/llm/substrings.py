"""Removing text that occurs earlier, down to the byte.

Every byte covered by a ``length``-byte string that also starts earlier goes.
Equal strings choose the same anchor: of the short grams inside them, the one
with the smallest hash.  Strings next to each other mostly share their anchor,
so a document becomes a short list of stretches, each with an anchor.  Only
stretches with equal anchors can hold equal strings.

Stretches that are equal as a whole are settled by their hashes.  The others,
which lie at the edges of what was copied, are collected by anchor, and the
order of their suffixes brings equal strings together.  A passage that very
many texts share can leave more stretches to one anchor than a task should
hold.  Those are cut into single strings, which their hashes settle too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.shared import in_small_batches, written
from flowtally.llm.suffixsort import sorted_suffixes
from flowtally.llm.textbatch import chunks, span_hashes
from flowtally.sources.tables import read_table

LENGTH = 100
GRAM = 20
SHARD = 3 << 19  # bytes of stretches whose suffixes are sorted together; no anchor keeps more
PIECE = 1 << 22  # start positions handled at once; must stay under 2**24

# A stretch's place packs its first start and the number of starts.
_COUNT = 1 << 16


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(row, start, count, anchor, content): runs of starts that share an anchor.

    ``start`` counts from the row's first byte, ``content`` is a hash of all
    bytes that the run's strings cover.
    """
    found = []
    low = np.uint64((1 << 24) - 1)
    window = length - GRAM + 1
    for begin in range(0, len(data) - length + 1, PIECE):
        piece = data[begin:begin + PIECE + length - 1]
        starts = np.arange(len(piece) - length + 1)
        grams = np.arange(len(piece) - GRAM + 1)
        hashes = span_hashes(piece, grams, grams + GRAM)
        least, width = (hashes & ~low) | grams.astype(np.uint64), 1
        while 2 * width <= window:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if width < window:
            least = np.minimum(least[:len(starts)], least[window - width:])
        anchor = (least & low).astype(np.int64)
        row = np.searchsorted(offsets, starts + begin, "right") - 1
        inside = starts + begin + length <= offsets[row + 1]
        starts, row, anchor = starts[inside], row[inside], anchor[inside]
        if not len(starts):
            continue
        cut = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])])
        last = np.r_[cut[1:], len(starts)] - 1
        found.append((row[cut], starts[cut] + begin - offsets[row[cut]], last - cut + 1, hashes[anchor[cut]],
                      span_hashes(piece, starts[cut], starts[last] + length)))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 5


def _list_stretches(length: int):
    """The stretches of all texts.  Of equal ones in a batch, all but the earliest are copies for certain."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row + first, *rest) for first, _, data, offsets in chunks(batch["text"])
                     for row, *rest in [stretches(data, offsets, length)]]
            if not found:
                continue
            row, start, count, anchor, content = (np.concatenate(x) for x in zip(*found))
            anchor, content = (x.astype(np.uint64).view(np.int64) for x in (anchor, content))
            ids = batch["id"].dictionary_encode()
            rank = np.argsort(np.argsort(ids.dictionary.to_numpy(zero_copy_only=False)))[ids.indices.to_numpy()]
            order = np.lexsort((rank[row] * (1 << 40) + start, content + 3 * anchor))
            copied = np.zeros(len(row), bool)
            same = np.ones(max(0, len(row) - 1), bool)
            for x in (anchor, content):
                same &= x[order[1:]] == x[order[:-1]]
            same_place = (rank[row[order[1:]]] == rank[row[order[:-1]]]) & (start[order[1:]] == start[order[:-1]])
            copied[order[1:]] = same & ~same_place
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(row)), pa.array(start * _COUNT + count), pa.array(anchor),
                 pa.array(content), pa.array(copied)], ["id", "place", "anchor", "content", "copied"])

    return run


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks whole copies, and the stretches that must be compared in detail.

    Rows already known as copies pass through.  The others come in the order
    of anchor, content, id and place.  The first row of a content stands for it.  It needs a comparison when its anchor has other
    contents too; the row carried over from batch to batch may still get one.
    """
    carried, open_ = None, False
    for batch in batches:
        yield batch.filter(batch["copied"]).select(["id", "place", "anchor", "copied"])
        batch = batch.filter(pc.invert(batch["copied"]))
        if not batch.num_rows:
            continue
        rows = batch if carried is None else pa.Table.from_batches([carried, batch]).combine_chunks().to_batches()[0]
        anchor, content = rows["anchor"].to_numpy(), rows["content"].to_numpy()
        same_anchor = np.r_[False, anchor[1:] == anchor[:-1]]
        first = np.flatnonzero(~(same_anchor & np.r_[False, content[1:] == content[:-1]]))
        copies = np.setdiff1d(np.arange(len(anchor)), first, assume_unique=True)
        joined = np.r_[same_anchor[first][1:], False]
        compare = same_anchor[first] | joined
        if carried is not None:
            compare[0] = open_ and joined[0]
            settled = not open_ or compare[0]
        else:
            settled = compare[0]
        if len(first) > 1:
            settled = compare[-1]
        source = first[np.searchsorted(first, copies, "right") - 1]
        own = pc.equal(rows["id"].take(pa.array(copies)), rows["id"].take(pa.array(source)))
        place = rows["place"].to_numpy()
        copies = copies[~(own.to_numpy(zero_copy_only=False) & (place[copies] == place[source]))]
        picked = np.r_[copies, first[compare]]
        yield pa.RecordBatch.from_arrays(
            [*(rows[c].take(pa.array(picked)) for c in ("id", "place", "anchor")),
             pa.array(np.arange(len(picked)) < len(copies))], ["id", "place", "anchor", "copied"])
        carried, open_ = rows.slice(int(first[-1]), 1), not settled


def _single_strings(parts: list[bytes], owner: np.ndarray, start: np.ndarray, rank: np.ndarray,
                    length: int) -> tuple[np.ndarray, ...]:
    """(row, place, hash, copied): the strings of all ``parts``, one by one.

    Of equal strings only the earliest needs a partner elsewhere.  The others
    are copies for certain, and neighbouring ones make one place.
    """
    data = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array([len(p) for p in parts])
    count = sizes - length + 1
    part = np.repeat(np.arange(len(parts)), count)
    step = np.arange(len(part)) - np.repeat(np.cumsum(count) - count, count)
    at = (np.cumsum(sizes) - sizes)[part] + step
    content = span_hashes(data, at, at + length).view(np.int64)
    row, begin = owner[part], start[part] + step
    order = np.lexsort((begin, rank[row], content))
    fresh = np.r_[True, content[order[1:]] != content[order[:-1]]]
    earliest = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
    copied = np.zeros(len(order), bool)
    copied[order] = (rank[row[order]] != rank[row[earliest]]) | (begin[order] != begin[earliest])
    # runs of copies within a part; every other string is a run of its own
    cut = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | ~copied[1:] | ~copied[:-1]])
    return row[cut], begin[cut] * _COUNT + np.diff(np.r_[cut, len(part)]), content[cut], copied[cut]


def _cut_out(length: int):
    """The bytes of each listed stretch, from documents with their lists.

    Stretches of crowded anchors come as single strings instead, with a hash
    for the anchor and without bytes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "anchor", "place", "part", "copied"]
        for batch in batches:
            wanted = batch["wanted"]
            owner = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy())
            listed = wanted.flatten()
            place = listed.field("place").to_numpy()
            crowded = listed.field("crowded").to_numpy(zero_copy_only=False)
            start, end = place // _COUNT, place // _COUNT + place % _COUNT + length - 1
            texts, parts = batch["text"], []
            for row, group in enumerate(np.split(np.arange(len(owner)), np.searchsorted(owner, range(1, len(wanted))))):
                text = texts[row].as_py()
                parts += [text[a:b] for a, b in zip(start[group].tolist(), end[group].tolist())]
            whole, cut = np.flatnonzero(~crowded), np.flatnonzero(crowded)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(owner[whole])), listed.field("anchor").take(pa.array(whole)),
                 pa.array(place[whole]), pa.array([parts[i] for i in whole], pa.binary()),
                 pa.array(np.zeros(len(whole), bool))], names)
            ids = batch["id"].dictionary_encode()
            rank = np.argsort(np.argsort(ids.dictionary.to_numpy(zero_copy_only=False)))[ids.indices.to_numpy()]
            size = np.cumsum([len(parts[i]) for i in cut])
            for some in np.split(cut, np.flatnonzero(np.diff(size // SHARD)) + 1) if len(cut) else ():
                row, at, content, copied = _single_strings([parts[i] for i in some], owner[some], start[some], rank, length)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(row)), pa.array(content), pa.array(at),
                     pa.nulls(len(row), pa.binary()), pa.array(copied)], names)

    return run


def later_starts(text: np.ndarray, strings: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Those of the ``strings``, given by their starts in ``text``, that occur earlier.

    ``order`` says for each string how early it stands.  Strings that share
    their first ``length`` bytes are neighbours in the order of suffixes.
    """
    which = np.full(len(text), -1, np.int64)
    which[strings] = np.arange(len(strings))
    ranked = np.concatenate([w[w >= 0] for w in (which[b] for b in sorted_suffixes(text, length))])
    view = np.lib.stride_tricks.sliding_window_view(text, length)
    equal = np.zeros(len(ranked), bool)
    for at in range(1, len(ranked), 50_000):
        now = strings[ranked[at:at + 50_000]]
        equal[at:at + 50_000] = (view[now] == view[strings[ranked[at - 1:at - 1 + len(now)]]]).all(1)
    group = np.cumsum(~equal)
    by_age = np.lexsort((order[ranked], group))
    later = np.r_[False, group[by_age][1:] == group[by_age][:-1]]
    return strings[ranked[by_age[later]]]


def _same_as_before(table: pa.Table, columns: list[str]) -> np.ndarray:
    """Whether each row equals the one before it in all ``columns``."""
    same = np.ones(max(0, len(table) - 1), bool)
    for name in columns:
        column = table[name].combine_chunks()
        same &= pc.equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.r_[False, same][:len(table)]


def _later_strings(rows: pa.Table) -> tuple[pa.RecordBatch, pa.Table]:
    """(id, place) of the single strings that stand earlier too, and the first row of the last hash.

    The strings come in the order of hash, id and place.
    """
    rows = rows.combine_chunks()
    fresh = ~_same_as_before(rows, ["anchor"])
    first = np.maximum.accumulate(np.where(fresh, np.arange(len(rows)), 0))
    source = rows.take(pa.array(first))
    own = pc.and_(pc.equal(rows["id"], source["id"]), pc.equal(rows["place"], source["place"]))
    later = rows.filter(pc.invert(own)).select(["id", "place"]).combine_chunks()
    return later, rows.take(pa.array(first[-1:]))


def _later_parts(table: pa.Table, length: int) -> pa.RecordBatch:
    """(id, place): the strings in a table of stretches that stand earlier in it too.

    The stretches come in the order of anchor, id and place.  Those of a
    repeated row follow each other and count once.
    """
    table = table.filter(pa.array(~_same_as_before(table, ["anchor", "id", "place"])))
    parts = table["part"].combine_chunks().cast(pa.large_binary())
    bounds = np.frombuffer(parts.buffers()[1], np.int64)[parts.offset:parts.offset + len(parts) + 1]
    text = np.frombuffer(parts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    count = np.diff(bounds) - length + 1
    part = np.repeat(np.arange(len(count)), count)
    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    ids = table["id"].combine_chunks()
    rank = ids.dictionary_encode()
    age = np.argsort(np.argsort(rank.dictionary.to_numpy(zero_copy_only=False)))[rank.indices.to_numpy()]
    start = table["place"].to_numpy() // _COUNT
    age = np.lexsort((start[part] + step, age[part]))
    order = np.empty(len(age), np.int64)
    order[age] = np.arange(len(age))
    gone = np.sort(later_starts(text, bounds[part] + step, order, length))
    owner = np.searchsorted(bounds, gone, "right") - 1
    begin = np.flatnonzero(np.r_[True, (np.diff(gone) != 1) | (np.diff(owner) != 0)][:len(gone)])
    run_length = np.diff(np.r_[begin, len(gone)])
    owner, where = owner[begin], gone[begin]
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(owner)), pa.array((start[owner] + where - bounds[owner]) * _COUNT + run_length)],
        ["id", "place"])


def _compare(length: int):
    """Compares stretches that come in the order of their anchors, about ``SHARD`` bytes at a time.

    Known copies pass through, and single strings are compared by their hashes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, string = [], 0, None
        for batch in batches:
            yield batch.filter(batch["copied"]).select(["id", "place"])
            single = pc.and_(pc.is_null(batch["part"]), pc.invert(batch["copied"]))
            strings = pa.Table.from_batches([batch.filter(single)])
            if len(strings):
                later, string = _later_strings(strings if string is None else pa.concat_tables([string, strings]))
                yield from later.to_batches()
            batch = batch.filter(pc.is_valid(batch["part"]))
            if not batch.num_rows:
                continue
            waiting.append(batch)
            size += batch.nbytes
            if size < SHARD or waiting[0]["anchor"][0] == batch["anchor"][-1]:
                continue
            table = pa.Table.from_batches(waiting)
            anchor = table["anchor"].to_numpy()
            last = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on in the next batch
            if last:
                yield _later_parts(table.slice(0, last), length)
                # a copy, so that the batches before it can be freed
                waiting = table.slice(last).take(np.arange(len(anchor) - last)).to_batches()
                size = sum(b.nbytes for b in waiting)
        if size:
            yield _later_parts(pa.Table.from_batches(waiting), length)

    return run


def _edges(rows: DataFrame, open_: DataFrame, length: int) -> DataFrame:
    """(id, anchor, place, part, copied): what must be compared of the ``open_`` stretches of ``rows``.

    An anchor keeps its stretches up to ``SHARD`` bytes in all.
    """
    crowded = written(open_.groupBy("anchor").agg(F.sum(F.col("place") % _COUNT + length - 1).alias("bytes"))
                      .where(F.col("bytes") > SHARD).select("anchor", F.lit(True).alias("crowded")), "crowded-anchors")
    stretch = F.struct("anchor", "place", F.coalesce("crowded", F.lit(False)).alias("crowded"))
    wanted = open_.join(crowded, "anchor", "left").groupBy("id").agg(F.collect_list(stretch).alias("wanted"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.join(wanted, "id").select("id", "text", "wanted").mapInArrow(
        _cut_out(length), f"id {kind}, anchor long, place long, part binary, copied boolean")


def repeated_starts(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, start, count): runs of starts whose ``length``-byte string starts earlier too.

    A string is earlier in a row of smaller id, or further left in the same
    row.  Starts count bytes from 0.  Rows of null id have no part in this.
    """
    rows = _rows(docs.where(F.col(id_col).isNotNull()), id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    listed = rows.mapInArrow(_list_stretches(length), f"id {kind}, place long, anchor long, content long, copied boolean")
    # Known copies need no partner, so they are dealt evenly instead of by their anchor.
    target = F.when(F.col("copied"), F.xxhash64("id", "place")).otherwise(F.col("anchor"))
    settled = written(listed.repartition(target).sortWithinPartitions("anchor", "content", "id", "place")
                      .mapInArrow(_settle, f"id {kind}, place long, anchor long, copied boolean"), "stretches")
    compared = (_edges(rows, settled.where("not copied"), length)
                .repartition(target).sortWithinPartitions("anchor", "id", "place")
                .mapInArrow(_compare(length), f"id {kind}, place long"))
    return settled.where("copied").select("id", "place").unionByName(compared).select(
        "id", F.expr(f"place div {_COUNT}").alias("start"), (F.col("place") % _COUNT).alias("count"))


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return in_small_batches(docs).select(F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))


def _cover(length: int):
    """The rest of each text after all listed strings are cut out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans = [], []
            for text, starts in zip(batch["text"], batch["starts"]):
                text = text.as_py()
                if not starts.is_valid:
                    kept.append(text)
                    spans.append([])
                    continue
                start = starts.values.field("start").to_numpy()
                end = start + starts.values.field("count").to_numpy() + length - 1
                order = np.argsort(start, kind="stable")
                start, reach = start[order], np.maximum.accumulate(end[order])
                new = np.flatnonzero(np.r_[True, start[1:] > reach[:-1]])
                begin, stop = start[new].tolist(), reach[np.r_[new[1:], len(start)] - 1].tolist()
                kept.append(b"".join(text[a:b] for a, b in zip([0, *stop], [*begin, len(text)])))
                spans.append([{"start": a, "end": b} for a, b in zip(begin, stop)])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch["text"]]),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], ["id", "n_bytes", "removed", "kept"])

    return run


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` without the bytes that earlier text covers.

    Returns (id, n_bytes, removed, kept): ``removed`` lists the removed spans
    as half-open byte ranges, ``kept`` holds the remaining bytes, which may
    begin or end inside a character.  Null texts are empty.  Ids must be
    unique; repeated rows are treated alike, as one.  Rows of null id keep
    their text.
    """
    rows = _rows(docs, id_col, text_col)
    gone = (repeated_starts(docs, length, id_col, text_col)
            .groupBy("id").agg(F.collect_list(F.struct("start", "count")).alias("starts")))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.join(gone, "id", "left").select("id", "text", "starts").mapInArrow(
        _cover(length),
        f"id {kind}, n_bytes long, removed array<struct<start: bigint, end: bigint>>, kept binary")


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when repeated 100-byte strings are removed."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        F.col("id").alias("doc_id"), "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
