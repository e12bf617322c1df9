"""Removing repeated runs of lines.

Every line has a number, equal for equal lines, and a document is a sequence
of them.  Prefix doubling names the runs that begin at each line: runs of two
lines are named by two line numbers, longer ones by two shorter names.  Places
whose name occurs once drop out after each round, so later rounds work on
repeated text alone, and the doubling ends when no name repeats.  Places that
share a name form an interval of the suffix order with that many lines in
common.  The earliest place of an interval keeps its lines, and the lines that
the others cover are removed; neighbouring places join to maximal runs.

A run needs some words to count, so closing brackets and blank lines stay where
they are.  Inside a longer copy they go with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.shared import WORD, held, in_small_batches
from flowtally.sources.tables import read_table

MIN_LINES = 3
MIN_WORDS = 10  # runs with fewer words may repeat
MAX_WORDS = 50  # runs of fewer lines may repeat up to this many words


def _repeated(places: DataFrame) -> DataFrame:
    """Those ``places`` whose name occurs at several of them."""
    shared = places.groupBy("name").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("name")
    return places.join(shared, "name", "left_semi")


def _longer(places: DataFrame, lines: int) -> DataFrame:
    """The runs at ``places`` made longer by ``lines``, at most doubled."""
    after = places.select("id", (F.col("line") - lines).alias("line"), F.col("name").alias("next"),
                          F.slice("words", -lines, lines).alias("more"))
    return places.join(after, ["id", "line"]).select(
        "id", "line", F.xxhash64("name", "next").alias("name"), F.concat("words", "more").alias("words"))


def repeated_runs(docs: DataFrame, min_lines: int = MIN_LINES, id_col: str = "doc_id", text_col: str = "text",
                  max_words: int = MAX_WORDS, min_words: int = MIN_WORDS) -> DataFrame:
    """(id, line, lines): places where a run of that many lines begins that began earlier too.

    Runs have ``min_lines`` lines, or that number doubled any number of times,
    and at least ``min_words`` words; or fewer lines and over ``max_words``
    words.  A doubled run with enough words in both halves is not listed, since
    its halves are.  Earlier means in a row of smaller id, or further up in the
    same row.  Lines count from 0 and end at line feeds.  Null texts, and rows of
    null id, have no part in this; repeated rows count once.
    """
    lines = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.posexplode(F.split(text_col, "\n")).alias("line", "value"))
    named = lines.select("id", "line", F.xxhash64("value").alias("name"),
                         F.regexp_count("value", F.lit(WORD)).alias("words"))
    # one count for each line of the run
    places = held(_repeated(named).distinct().withColumn("words", F.array("words")))
    total = F.aggregate("words", F.lit(0), lambda a, b: a + b)

    def listed(runs: DataFrame, width: int) -> DataFrame:
        return runs.select("id", "line", "name", F.lit(width).alias("lines"))

    def wordy(runs: DataFrame, width: int) -> DataFrame:
        return listed(runs.where(total > max_words), width)

    width, found = 1, []
    while width < min_lines:
        step = min(width, min_lines - width)
        found += [wordy(places, width), *(wordy(_longer(places, n), width + n) for n in range(1, step))]
        places = held(_repeated(_longer(places, step)))
        width += step
    places = places.select("id", "line", "name", total.alias("words"), F.lit(True).alias("new"))
    while True:
        found.append(listed(places.where(F.col("new") & (F.col("words") >= min_words)), width))
        after = places.select("id", (F.col("line") - width).alias("line"), F.col("name").alias("next"),
                              F.col("words").alias("more"))
        places = held(_repeated(places.join(after, ["id", "line"]).select(
            "id", "line", F.xxhash64("name", "next").alias("name"), (F.col("words") + F.col("more")).alias("words"),
            (F.least("words", "more") < min_words).alias("new"))))
        if places.isEmpty():
            break
        width *= 2
    runs = reduce(DataFrame.unionByName, found)
    # In runs of one repeated line, different widths can have the same name.
    run = ["name", "lines"]
    first = runs.groupBy(*run).agg(F.min(F.struct("id", "line")).alias("first"))
    return runs.join(first, run).where(F.struct("id", "line") > F.col("first")).select("id", "line", "lines")


def _drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, runs = [], [], []
        for text, starts in zip(batch["text"], batch["starts"]):
            lines = text.as_py().split("\n") if text.is_valid else []
            gone = np.zeros(len(lines) + 1, np.int64)
            if starts.is_valid:
                at = starts.values.field("line").to_numpy()
                np.add.at(gone, at, 1)
                np.add.at(gone, at + starts.values.field("lines").to_numpy(), -1)
            gone = np.cumsum(gone)[:-1] > 0
            edge = np.flatnonzero(np.diff(np.r_[False, gone, False]))
            runs.append([{"line": a, "lines": b - a} for a, b in edge.reshape(-1, 2).tolist()])
            counts.append(len(lines))
            texts.append("\n".join(x for x, g in zip(lines, gone) if not g) if text.is_valid else None)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(counts, pa.int64()),
             pa.array(runs, pa.list_(pa.struct([("line", pa.int64()), ("lines", pa.int64())]))),
             pa.array(texts, pa.string())], ["id", "n_lines", "removed", "text"])


def remove_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES, id_col: str = "doc_id",
                          text_col: str = "text", max_words: int = MAX_WORDS,
                          min_words: int = MIN_WORDS) -> DataFrame:
    """Every row of ``docs`` without later copies of long runs of lines.

    Long are runs of ``min_lines`` lines or more with at least ``min_words``
    words, and runs of over ``max_words`` words (see :func:`repeated_runs`).
    Returns (id, n_lines, removed, text): ``removed`` lists the maximal runs
    taken out, by first line and length, and ``text`` is what remains.  A null
    text stays null and has no lines; an empty text is one empty line.  Ids
    must be unique but for repeated rows; rows of null id keep their text.
    """
    rows = in_small_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    starts = (repeated_runs(docs, min_lines, id_col, text_col, max_words, min_words).groupBy("id")
              .agg(F.collect_list(F.struct("line", "lines")).alias("starts")))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.join(starts, "id", "left").select("id", "text", "starts").mapInArrow(
        _drop_lines,
        f"id {kind}, n_lines long, removed array<struct<line: bigint, lines: bigint>>, text string")


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without repeated runs of three lines and ten words or more, or of over 50 words."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
