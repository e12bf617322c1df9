"""Phrase mining against plain counting.  All texts are made up."""

import re
from collections import Counter

import numpy as np
import pytest

from flowtally.llm import phrases
from flowtally.llm.phrases import Summary, collocations, frequent_phrases, top_phrases

SCHEMA = "doc_id long, text string, lang string, n string, phrase string"


def counted(rows, longest):
    """Counter of (lang, words, phrase), with each language's words under (lang, 0, "")."""
    out = Counter()
    for text, lang in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            out[lang or "und" if lang is None else lang, 0, ""] += len(words)
            for k in range(1, longest + 1):
                for i in range(len(words) - k + 1):
                    out[lang or "und" if lang is None else lang, k, " ".join(words[i:i + k])] += 1
    return out


def best(counts, least, most):
    """The ranked result from plain counts."""
    found = {key: n for key, n in counts.items() if key[1] > 1 and n >= least}
    inside = {}
    for (lang, k, phrase), n in found.items():
        words = phrase.split(" ")
        for m in range(2, k):
            for i in range(k - m + 1):
                part = lang, m, " ".join(words[i:i + m])
                inside[part] = max(inside.get(part, 0), n)
    rows = {}
    for (lang, k, phrase), a in found.items():
        if 100 * inside.get((lang, k, phrase), 0) >= 50 * a:
            continue
        words = phrase.split(" ")
        cuts = []
        for i in range(1, k):
            left, right = counts[lang, i, " ".join(words[:i])], counts[lang, k - i, " ".join(words[i:])]
            cuts.append((1_000_000 * a * a // (left * right), i, left, right))
        score, _, left, right = min(cuts)
        rows.setdefault(lang, []).append((-score, -a, phrase.encode(), phrase, a, left, right, counts[lang, 0, ""], score))
    return {(lang, i + 1, *row[3:]) for lang, group in rows.items() for i, row in enumerate(sorted(group)[:most])}


def made_up(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    words = ["new", "New", "york", "city", "the", "the", "river", "Übung", "café", "a", "bank.", "of,", "x\ty", "\n", "é!"]
    return " ".join(rng.choice(words, n))


def rows():
    texts = [made_up(i, 40 * i) for i in range(25)] + [None, "", "  ", "...", "a a a a a a a a a a a a a a", "new york"]
    return [(i, t, [None, "en", "fr", "en", ""][i % 5], "odd", "odd") for i, t in enumerate(texts)] * 2


@pytest.mark.parametrize("segment", [50, 4 << 20])
def test_counts_equal_plain_counting(spark, monkeypatch, segment):
    monkeypatch.setattr(phrases, "SEGMENT_BYTES", segment)
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(3)
    plain = counted([r[1:3] for r in rows()], 4)
    got = {(r.lang, r.words, r.phrase): r.n for r in frequent_phrases(docs, longest=4, least=5).collect()}
    assert got == {key: n for key, n in plain.items() if n >= 5 or (key[1] == 0 and n)}


def test_scores_equal_plain_scores(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    plain = counted([r[1:3] for r in rows()], 3)
    got = {(r.lang, r.phrase, r.a, r.l, r.r, r.n, r.score) for r in collocations(frequent_phrases(docs)).collect()}
    assert got == {(lang, *rest) for lang, _, *rest in best(plain, 10, 10 ** 9)}
    assert frequent_phrases(docs.where("false")).count() == 0


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(3)
    keys = np.r_[rng.integers(0, 50_000, 60_000), np.repeat(np.arange(100_000, 100_050), 10), np.full(30_000, 7)]
    rng.shuffle(keys)
    summary = Summary(least=10, places=8_000)
    for part in np.array_split(keys, 40):
        summary.add(*np.unique(part, return_counts=True))
    kept = set(summary.frequent().tolist())
    counts = dict(zip(*np.unique(keys, return_counts=True)))
    assert {int(k) for k, n in counts.items() if n >= 10} <= kept
    assert 0 < summary.lost < 10 and len(summary.keys) <= 8_000


def test_summary_grows_rather_than_lose_a_frequent_key():
    summary = Summary(least=3, places=10)
    for _ in range(3):
        summary.add(np.arange(1000), np.ones(1000, np.int64))
    assert len(summary.frequent()) == 1000


def test_top_phrases_of_documents(spark, sf_small):
    docs = [(r.text, r.lang) for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    assert {tuple(r) for r in top_phrases(spark, sf_small).collect()} == best(counted(docs, 3), 10, 2000)
