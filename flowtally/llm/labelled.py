"""Drawing labelled texts for training, and carrying scores back to rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.llm.shared import held, in_small_batches


def fold(id_col: Column, folds: int) -> Column:
    """The fold of an id, from 0: the CRC-32 of its decimal text modulo ``folds``."""
    return F.pmod(F.crc32(F.coalesce(id_col.cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(text, label) of at most ``limit`` labelled rows, drawn by a hash of the id.

    Ids with several labels count once, with the smallest.  The drawn ids are
    few by ``limit``, so they are broadcast and the documents are not shuffled.
    """
    drawn = (labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull())
             .groupBy(F.col(id_col).alias("id")).agg(F.min(label).cast("int").alias("label"))
             .orderBy(F.xxhash64("id"), "id").limit(limit))
    texts = in_small_batches(docs).select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return held(texts.join(F.broadcast(drawn), "id").select("text", "label"))


def score_column(text: Column | str, score: Callable[[pa.Array], np.ndarray]) -> Column:
    """The score of each text, ``score`` taking a batch of them."""
    return F.arrow_udf(lambda texts: pa.array(score(texts), pa.float64()), "double")(text)
