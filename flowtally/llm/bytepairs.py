"""Byte-level BPE encoding and decoding as a tree of halves.

Encodings of two halves are joined by encoding a window around the seam anew.
The window grows until nothing outside it can change, so every join costs a few
words however long the text is, and no text is ever merged in one go:

- In running text the window ends where white space follows another character.
  No match of the split pattern spans such a place or depends on what lies
  beyond it, so the encodings on both sides are independent.
- Inside one very long match (an unbroken run of letters, say) the window ends
  between two tokens that the encoder keeps apart when it sees only these two.
  Merges are taken in the order of their ranks, so the first merge across a
  boundary in the whole run would also happen in the pair alone; if every pair
  of neighbours stays apart, the token list is the encoding of the whole.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowtally.llm.shared import in_small_batches
from flowtally.sources.tables import read_table

# How the vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 1024
LEAF_BYTES = 512
LEAF_TOKENS = 1 << 16
FIRST_BREAK = re.compile(r"\S(?=[ \n])")
LAST_BREAK = re.compile(r".*\S(?=[ \n])", re.DOTALL)


class BytePairs:
    """Encoder and decoder for one vocabulary, given as the bytes of its rank file."""

    def __init__(self, rank_file: bytes, leaf_chars: int = LEAF_CHARS, leaf_bytes: int = LEAF_BYTES):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.bpe = tiktoken.Encoding("byte-pairs", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.merge = self.bpe._core_bpe.encode_single_piece
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(SPLIT)
        self.leaf_chars, self.leaf_bytes = leaf_chars, leaf_bytes
        self.apart = lru_cache(1 << 16)(lambda a, b: self.merge(self.tokens[a] + self.tokens[b]) == [a, b])

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the text."""
        if len(text) <= self.leaf_chars:
            return np.array(self.bpe.encode_ordinary(text), np.int32)
        if not FIRST_BREAK.search(text):
            return self._unbroken(text)
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self._join(left, self.encode(left), right, self.encode(right))

    def _join(self, left: str, a: np.ndarray, right: str, b: np.ndarray) -> np.ndarray:
        reach = 32
        while not (found := LAST_BREAK.match(left[-reach:])) and reach < len(left):
            reach *= 2
        before = left[-reach:][found.end() if found else 0:]
        found = FIRST_BREAK.search(right)
        after = right[:found.end() if found else len(right)]
        gone = [len(self._window(x)) for x in (before, after)]
        return np.concatenate([a[:len(a) - gone[0]], self._window(before + after), b[gone[1]:]])

    def _window(self, text: str) -> np.ndarray:
        return self._unbroken(text) if len(text) > self.leaf_chars else np.array(self.bpe.encode_ordinary(text), np.int32)

    def _unbroken(self, text: str) -> np.ndarray:
        parts = [np.array(self._run(m.group().encode()), np.int32) for m in self.split.finditer(text)]
        return np.concatenate(parts) if parts else np.zeros(0, np.int32)

    def _run(self, data: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        if len(data) <= self.leaf_bytes:
            return self.merge(data)
        left, right = self._run(data[:len(data) // 2]), self._run(data[len(data) // 2:])
        width = 4
        while True:
            a, b = max(0, len(left) - width), min(width, len(right))
            window = self.merge(b"".join(self.tokens[t] for t in left[a:] + right[:b]))
            if ((a == 0 or self.apart(left[a - 1], window[0]))
                    and (b == len(right) or self.apart(window[-1], right[b]))):
                return left[:a] + window + right[b:]
            width *= 2

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the tokens stand for."""
        if len(ids) <= LEAF_TOKENS:
            return self.bpe.decode_bytes(ids.tolist())
        return self.decode(ids[:len(ids) // 2]) + self.decode(ids[len(ids) // 2:])


def _encoder(rank_file: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(rank_file)
        for batch in batches:
            ids = [pairs.encode(text.as_py() or "") for text in batch["text"]]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
            yield pa.RecordBatch.from_arrays([batch["id"], tokens], ["id", "tokens"])

    return run


def _decoder(rank_file: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(rank_file)
        for batch in batches:
            data = pa.array([pairs.decode(row.values.to_numpy()) if row.is_valid else None for row in batch["tokens"]],
                            pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, data], [*batch.schema.names, "data"])

    return run


def read_ranks(path: str) -> bytes:
    """The rank file of a vocabulary: a token in base64 and its rank per line."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, tokens) for every row of ``docs``.

    Null and empty texts have no tokens.  Rows of repeated or null ids are
    encoded like others, other columns are ignored, and an empty table gives no
    rows.  Special tokens' names are ordinary text.  Long texts are encoded in
    pieces, so they need memory for the text and its tokens only.
    """
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType),
                           T.StructField("tokens", T.ArrayType(T.IntegerType()))])
    texts = in_small_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_encoder(rank_file), schema)


def decode_tokens(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """``encoded`` with ``data``, the bytes that its ``tokens`` stand for.

    Tokens can end inside a character, so the result is binary; that of a whole
    text is valid UTF-8.  No tokens give no bytes, and null gives null.
    """
    schema = T.StructType([*encoded.schema.fields, T.StructField("data", T.BinaryType())])
    return in_small_batches(encoded).mapInArrow(_decoder(rank_file), schema)


def digest_documents(spark: SparkSession, data_dir: str, rank_path: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of the ids and of the text decoded from them."""
    path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = read_ranks(path)
    encoded = encode_texts(read_table(spark, data_dir, "documents"), ranks)
    ids = F.array_join(F.col("tokens").cast("array<string>"), ",")
    return decode_tokens(encoded, ranks).select(
        F.col("id").alias("doc_id"), F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))
