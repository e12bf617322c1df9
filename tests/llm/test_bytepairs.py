"""Byte-level BPE against a merge loop in plain Python.  All texts are made up."""

import hashlib
import os

import numpy as np
import pytest
import regex

from flowtally.llm.bytepairs import SPLIT, BytePairs, decode_tokens, digest_documents, encode_texts, read_ranks


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def merged(table: dict[bytes, int], data: bytes) -> list[int]:
    """Merge the neighbours of lowest rank, the first ones of equals, until none is left."""
    parts = [data[i:i + 1] for i in range(len(data))]
    while len(parts) > 1:
        rank, i = min((table.get(parts[i] + parts[i + 1], 1 << 30), i) for i in range(len(parts) - 1))
        if rank == 1 << 30:
            break
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return [table[p] for p in parts]


TEXTS = ["", " ", "one", "  two  spaces\n\n\n and they'll stay ", "don't 'retell' it's 'sale'", "übung café 東京都 🦋 é",
         "x" * 700, "\n" * 300 + "end", "abc" * 150, "1234567890" * 40, "tab\tand\x1cseparator\xa0wide", "'" * 200 + "s",
         "<|endoftext|>", "Donaudampfschifffahrt" * 20 + " 42"]


@pytest.mark.parametrize("leaf", [3, 20, 1024])
def test_tree_equals_plain_merging(ranks, leaf):
    pairs = BytePairs(ranks, leaf_chars=leaf, leaf_bytes=leaf)
    table = {token: rank for rank, token in pairs.tokens.items()}
    rng = np.random.default_rng(leaf)
    mixed = ["".join(rng.choice(list("ab 's\n1é!re"), 200)) for _ in range(40)]
    for text in TEXTS + mixed:
        expected = [t for m in regex.finditer(SPLIT, text) for t in merged(table, m.group().encode())]
        got = pairs.encode(text)
        assert got.tolist() == expected, text
        assert pairs.decode(got) == text.encode()


def test_long_texts_equal_the_encoding_in_one_go(ranks):
    pairs = BytePairs(ranks)
    rng = np.random.default_rng(5)
    words = ["river", "Übung", "42", "isn't", "\n", "—", "lantern,", "  "]
    for text in (" ".join(rng.choice(words, 60_000)), "".join(rng.choice(list("acgt"), 200_000)), "a" * 300_000):
        ids = pairs.encode(text)
        assert ids.tolist() == pairs.bpe.encode_ordinary(text)
        assert pairs.decode(ids) == text.encode()


def test_rows_round_trip(spark, ranks):
    rows = [(1, t, "odd", "odd") for t in TEXTS] + [(None, None, "odd", "odd"), (7, "one", "odd", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string, data string").repartition(3)
    got = decode_tokens(encode_texts(docs, ranks), ranks).collect()
    assert sorted(bytes(r.data) for r in got) == sorted((r[1] or "").encode() for r in rows)
    assert {r.id for r in got} == {1, 7, None}
    assert encode_texts(docs.where("false"), ranks).count() == 0


def test_document_digests(spark, sf_small, ranks):
    pairs = BytePairs(ranks)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    rows = digest_documents(spark, sf_small).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = pairs.bpe.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            hashlib.sha256(texts[r.doc_id].encode()).hexdigest())
