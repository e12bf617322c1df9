"""Dropping redelivered messages with one bit of state per message.

A topic partition numbers its messages, so the ones seen so far fit in bitmaps.
The state store keeps one bitmap for every block of offsets; it is checkpointed
with the stream, so copies are also found after a restart, however late.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from flowtally.schemas import MESSAGE_COORDINATES

BLOCK_OFFSETS = 1 << 15
# Whole messages pass through Python, and Spark keeps some fifty frames of a block in memory there.
FRAME_MESSAGES = 250
FRAME_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def short_frames(spark: SparkSession) -> Iterator[None]:
    """Streams started within hand at most ``FRAME_MESSAGES`` rows at a time to Python.

    A stream keeps the settings that the session had at its start, so the
    session gets its own value back.
    """
    before = spark.conf.get(FRAME_SETTING)
    # Zero and less mean no limit.
    spark.conf.set(FRAME_SETTING, min(int(before), FRAME_MESSAGES) if int(before) > 0 else FRAME_MESSAGES)
    try:
        yield
    finally:
        spark.conf.set(FRAME_SETTING, before)


def _first_copies(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    bits = np.frombuffer(state.get[0], np.uint8) if state.exists else np.zeros(BLOCK_OFFSETS // 8, np.uint8)
    seen = np.unpackbits(bits).astype(bool)
    for frame in frames:
        at = frame["msg_offset"].to_numpy() % BLOCK_OFFSETS
        fresh = ~seen[at] & ~pd.Series(at).duplicated().to_numpy()
        seen[at] = True
        yield frame[fresh].drop(columns="block")
    state.update((np.packbits(seen).tobytes(),))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """The message stream without copies of messages that came before, in this batch or any other.

    A message is known by topic, partition and offset, which must not be null.
    The result is a stream in append mode; start it within :func:`short_frames`
    to keep the memory of the Python workers low.
    """
    block = F.floor(F.col("msg_offset") / BLOCK_OFFSETS).cast("long")
    return (messages.withColumn("block", block).groupBy(*MESSAGE_COORDINATES[:2], "block")
            .applyInPandasWithState(_first_copies, messages.schema, "bits binary", "append", GroupStateTimeout.NoTimeout))
