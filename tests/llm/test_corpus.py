"""Corpus operators against brute-force versions on small tables with odd rows.

All texts here are made up for the tests.
"""

import hashlib
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from flowtally.llm import (decontaminate, exact, lines, mixing, quality, sharding, simhash, substrings, suffixsort,
                           toxicity)

WORDS = ["river", "stone", "amber", "Cloud", "ferry", "lantern", "übung", "café", "orchard", "winter", "signal"]
SCHEMA = "doc_id long, text string, source string, size string, id string, shard string"


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(w + "\n" * int(rng.random() < 0.1) for w in rng.choice(WORDS, n))


def rows() -> list[tuple]:
    """Texts with copies, near copies, nulls, blanks, one long text and columns of clashing names."""
    base = prose(1, 120)
    texts = [base, base, base.replace("river", "brook", 1), None, "", "  \t\n", "one", "two words", prose(2, 90),
             "x " * 300, base.replace(" ", "  "), prose(3, 5000), base + " " + prose(4, 60), prose(5, 3), None]
    return [(i * 7 % 100, t, None if i % 4 == 0 else f"s{i % 3}", "odd", "odd", "odd") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, empty):
    norm = {i: re.sub(r"[ \t-\r]+", " ", t or "") for i, t, *_ in rows()}
    groups = {}
    for i, t in norm.items():
        groups.setdefault(t, []).append(i)
    got = {r.id: tuple(r)[1:] for r in exact.exact_duplicates(docs).collect()}
    assert got == {i: (min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest())
                   for i, t in norm.items()}
    assert exact.exact_duplicates(empty).count() == 0


def test_exact_duplicates_keep_rows_without_id(spark):
    got = exact.exact_duplicates(spark.createDataFrame([(None, "a"), (3, "a"), (None, "b")], "doc_id long, text string"))
    assert sorted((r.id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got.collect()) == [
        (0, 0, 1, True), (0, 3, 2, False), (3, 3, 2, True)]


def plain_fingerprint(text: str | None) -> int:
    words = [w for w in re.split(r"[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(bits: dict[int, int], distance: int) -> dict[int, int]:
    label = {i: i for i in bits}
    for _ in bits:
        for a in bits:
            label[a] = min(label[b] for b in bits if (bits[a] ^ bits[b]).bit_count() <= distance)
    return label


def test_near_duplicates(docs, empty):
    bits = {i: plain_fingerprint(t) for i, t, *_ in rows()}
    got = {r.id: (r.bits % (1 << 64), r.component) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (bits[i], c) for i, c in components(bits, 4).items()}
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("part", [8, 10_000])
def test_close_links_connect_dense_buckets(spark, part):
    rng = np.random.default_rng(0)
    centres = rng.integers(0, 1 << 63, 6).tolist()
    bits = {c ^ sum(1 << int(b) for b in rng.choice(20, rng.integers(0, 4))) for c in centres for _ in range(40)}
    bits = {i: b for i, b in enumerate(sorted(bits))}
    prints = spark.createDataFrame([(b,) for b in bits.values()], "bits long")
    label = {b: b for b in bits.values()}
    links = [tuple(r) for r in simhash.close_links(prints, 4, bucket_part=part).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    for _ in bits:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert label == {bits[i]: bits[c] for i, c in components(bits, 4).items()}


def test_block_masks_share_a_block():
    rng = np.random.default_rng(1)
    for size in (1, 10 ** 6, 10 ** 9, 10 ** 12):
        masks = simhash.block_masks(4, size)
        for _ in range(200):
            flips = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
            assert any(m & flips == 0 for m in masks)


def test_shards(docs, empty):
    tree = sharding.plan_tree(11)
    got = sharding.assign_shards(docs, tree).collect()
    text = {i: (t or "").encode() for i, t, *_ in rows()}
    assert {r.id: (r.size, r.text_crc32) for r in got} == {i: (len(t) + 16, zlib.crc32(t)) for i, t in text.items()}
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(empty, tree).count() == 0


def test_shards_follow_weights_and_growth(spark):
    keys = spark.range(20_000).withColumnRenamed("id", "k")
    tree = [[{0: 1.0, 1: 3.0}, {2: 2.0}], [{3: 0.0, 4: 2.0}]]
    placed = keys.select(sharding.shard_of(F.col("k"), tree).alias("a"),
                         sharding.shard_of(F.col("k"), sharding.grow_tree(tree, 2.0)).alias("b")).toPandas()
    share = placed["a"].value_counts(normalize=True)
    assert {s: round(share[s] * 8, 1) for s in share.index} == pytest.approx({0: 1, 1: 3, 2: 2, 4: 2}, abs=0.15)
    moved = placed[placed["a"] != placed["b"]]
    assert set(moved["b"]) == {5} and abs(len(moved) / 20_000 - 0.2) < 0.02


def test_reweighting_moves_rows_only_to_or_from_the_changed_rack(spark):
    keys = spark.range(5_000)
    before, after = [[{0: 1.0, 1: 1.0}, {2: 1.0}]], [[{0: 1.0, 1: 1.0}, {2: 2.0}]]
    moved = (keys.select(sharding.shard_of(F.col("id"), before).alias("a"), sharding.shard_of(F.col("id"), after).alias("b"))
             .where("a != b").distinct().collect())
    assert {r.b for r in moved} == {2}


def test_mix(docs, empty):
    mixed = mixing.mix_sources(docs, mixing.cycle_weights).collect()
    size = {i: len(re.findall(r"[^ \t-\r]+", t or "")) for i, t, *_ in rows()}
    source = {i: s for i, _, s, *_ in rows()}
    assert {r.id: r["size"] for r in mixed} == size
    for name in set(source.values()):
        own = [r for r in mixed if source[r.id] == name]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 5
        assert own[0].source_size == sum(size[r.id] for r in own)
    assert all(0 <= r.taken <= 3 * r["size"] for r in mixed)
    again = mixing.mix_sources(docs.repartition(2), mixing.cycle_weights).collect()
    assert {r.id: r.taken for r in again} == {r.id: r.taken for r in mixed}
    applied = mixing.apply_mix(docs, mixing.mix_sources(docs, mixing.cycle_weights))
    assert applied.columns == docs.columns
    words = {}
    for r in applied.collect():
        words[r.doc_id] = words.get(r.doc_id, 0) + len(re.findall(r"[^ \t-\r]+", r.text))
    assert words == {r.id: r.taken for r in mixed if r.taken}
    assert mixing.mix_sources(empty, mixing.cycle_weights).count() == 0


def test_apportionment():
    assert mixing.apportion([53.0, 24.0, 23.0], 7) == [[3], [2], [2]]
    quotas = mixing.apportion([50.0, 30.0, 20.0], 100, shards=10)
    assert quotas == [[5] * 10, [3] * 10, [2] * 10]
    assert mixing.level_targets([10, 100, 100], [2.0, 1.0, 1.0]) == [30.0, 90.0, 90.0]
    assert mixing.apportion([], 5) == []


def test_small_sources_meet_their_targets():
    sizes = {"huge": 5_000_000_000, "large": 40_000_000, "small": 30_000, "tiny": 100, "word": 1, "blank": 0}
    shares = mixing.plan_mix(sizes, dict.fromkeys(sizes, 1.0), shards=4)
    assert {s.source: s.target for s in shares if s.size < 10 ** 9} == {
        s: 3.0 * n for s, n in sizes.items() if n < 10 ** 9}
    for share in shares:
        assert sum(share.quotas) == pytest.approx(share.target, rel=0.01, abs=1)


def test_a_tiny_source_beside_a_huge_one_stays_in_the_mix(spark):
    docs = spark.createDataFrame([(1, "a b c d", "tiny"), (2, "x " * 400_000, "huge")],
                                 "doc_id long, text string, source string")
    mixed = {r.id: r.taken for r in mixing.mix_sources(docs, mixing.cycle_weights).collect()}
    assert mixed[1] == 12 and mixed[2] == pytest.approx(399_992, rel=0.01)


def test_contamination(spark, empty):
    item = "the quick brown fox jumps over the lazy dog while seven wizards brew strong tea at noon"
    half = item.split()
    moved = " ".join(half[9:] + ["and", "then"] + half[:9])
    items = spark.createDataFrame([(1, item), (2, "tiny item"), (3, None), (4, ""), (None, item)], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "before " + item.upper().replace(" ", "\n") + " after"), (2, moved), (3, " ".join(half[:9])), (4, None),
        (5, ""), (6, "a tiny item here"), (7, "tiny"), (7, "item"), (8, f"{item} {item}")], "doc_id long, text string")
    got = decontaminate.contaminated(docs, items).collect()
    assert sorted((r.id, r.item_id, r.matched_words, r.tiles) for r in got) == [
        (1, 1, 17, 1), (2, 1, 17, 2), (6, 2, 2, 1), (8, 1, 17, 1)]
    several = decontaminate.contaminated(docs, items, pass_words=5).collect()
    assert sorted(map(tuple, several)) == sorted(map(tuple, got))
    assert decontaminate.contaminated(empty, items).count() == 0
    assert decontaminate.contaminated(docs, items.where("false")).count() == 0


def test_tiles_take_the_longest_match_first():
    # text words 0-9; item places: a run of 6 at 4, and one of 5 that overlaps it in the text
    marked = decontaminate.tiles(np.array([0, 3]), np.array([4, 20]), np.array([6, 5]), 5)
    assert marked == [(0, 4, 6)]


def plain_tiling(text: list[str], item: list[str], size: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling by trying every pair of places before each tile."""
    used_words, used_places, marked = set(), set(), []
    while True:
        best = (0, 0, 0)
        for w in range(len(text)):
            for p in range(len(item)):
                n = 0
                while (w + n < len(text) and p + n < len(item) and text[w + n] == item[p + n]
                       and w + n not in used_words and p + n not in used_places):
                    n += 1
                best = min(best, (-n, w, p))
        n, w, p = best
        if -n < size:
            return marked
        marked.append((w, p, -n))
        used_words.update(range(w, w - n))
        used_places.update(range(p, p - n))


def test_contamination_equals_plain_tiling(spark):
    rng = np.random.default_rng(5)
    letters = [rng.choice(list("abc"), n).tolist() for n in (30, 24, 18, 9, 4, 2)] + [["a"] * 12, ["a", "b"] * 8]
    texts = [rng.choice(list("abc"), n).tolist() for n in (60, 45, 5, 3, 1)] + [["a"] * 40, ["b", "a"] * 20, letters[0][15:] + letters[0][:15]]
    items = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(letters)], "item_id int, text string")
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id int, text string").coalesce(1)
    want = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(letters):
            marked = plain_tiling(text, item, min(5, len(item)))
            if sum(n for _, _, n in marked) >= 0.4 * len(item):
                want[d, i] = (sum(n for _, _, n in marked), len(marked))
    got = decontaminate.contaminated(docs, items, coverage=0.4).collect()
    assert {(r.id, r.item_id): (r.matched_words, r.tiles) for r in got} == want and len(want) > 15


def test_matches_of_a_repeated_phrase_stay_few():
    seeds = decontaminate.Seeds(["again " * 1_000], 5)
    (_, hashes, row), = decontaminate._word_hashes(pa.array(["again " * 20_000]))
    (size, match), = seeds.matches(hashes, row)
    assert match.shape[1] < 21_000
    assert decontaminate.tiles(*match[1:], size) == [(0, 0, 1_000)]


def test_suffix_order():
    rng = np.random.default_rng(0)
    for n in (1, 2, 17, 60, 200):
        for letters in (1, 2, 4):
            text = rng.integers(97, 97 + letters, n).astype(np.uint8)
            got = np.concatenate(list(suffixsort.sorted_suffixes(text, n)))
            assert got.tolist() == sorted(range(n), key=lambda i: bytes(text[i:]))


def test_suffix_order_with_queues_on_disk(monkeypatch):
    monkeypatch.setattr(suffixsort, "BLOCK", 4)
    test_suffix_order()


def plain_removal(texts: dict[int, bytes], length: int) -> dict[int, tuple]:
    seen, out = set(), {}
    for i in sorted(texts):
        text, gone = texts[i], np.zeros(len(texts[i]), bool)
        for s in range(len(text) - length + 1):
            gone[s:s + length] |= text[s:s + length] in seen
            seen.add(text[s:s + length])
        edge = np.flatnonzero(np.diff(np.r_[False, gone, False])).reshape(-1, 2).tolist()
        out[i] = (len(text), [tuple(e) for e in edge], bytes(np.frombuffer(text, np.uint8)[~gone]))
    return out


def test_repeated_substrings(docs, empty):
    got = {r.id: (r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in substrings.remove_repeats(docs).collect()}
    assert got == plain_removal({i: (t or "").encode() for i, t, *_ in rows()}, 100)
    assert substrings.remove_repeats(empty).count() == 0


def test_repeated_substrings_of_random_texts(spark):
    rng = np.random.default_rng(4)
    pool = ["".join(rng.choice(list("abc "), 90)) for _ in range(12)]
    texts = {i: "".join(rng.choice(pool, 6)) + "z" * int(rng.integers(0, 150)) for i in range(40)}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    got = {r.id: (r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in substrings.remove_repeats(table).collect()}
    assert got == plain_removal({i: t.encode() for i, t in texts.items()}, 100)


def test_a_passage_shared_by_many_texts_is_compared_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(substrings, "SHARD", 4_000)
    sizes, edges = [], substrings._edges

    def measured(*args):
        found = edges(*args)
        sizes.extend(r.n for r in found.groupBy("anchor").agg(F.sum(F.octet_length("part")).alias("n")).collect())
        return found

    monkeypatch.setattr(substrings, "_edges", measured)
    rng = np.random.default_rng(6)
    passage = "".join(rng.choice(list("abcdefgh "), 260))
    around = ["".join(rng.choice(list("abcdefgh "), 130)) for _ in range(90)]
    texts = {i: around[i % 90] + passage + around[i * 7 % 80] for i in range(120)}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    got = {r.id: (r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in substrings.remove_repeats(table).collect()}
    assert got == plain_removal({i: t.encode() for i, t in texts.items()}, 100)
    assert None in sizes and max(n or 0 for n in sizes) <= 4_000


def test_repeated_rows_and_null_ids_keep_their_text(spark):
    text = prose(9, 60)
    table = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert [bytes(r.kept).decode() for r in substrings.remove_repeats(table).collect()] == [text] * 3
    assert [r.text for r in lines.remove_repeated_lines(table).collect()] == [text] * 3


@pytest.mark.parametrize("shard", [substrings.SHARD, 100])
def test_repeated_rows_count_once_beside_a_partial_copy(spark, monkeypatch, shard):
    monkeypatch.setattr(substrings, "SHARD", shard)
    texts = {1: prose(20, 60), 2: prose(21, 60)}
    texts[3] = prose(22, 20) + texts[1][50:250] + prose(23, 20) + texts[2][:180]
    table = spark.createDataFrame([*texts.items()] * 2, "doc_id long, text string").repartition(3)
    got = sorted((r.id, bytes(r.kept)) for r in substrings.remove_repeats(table).collect())
    kept = {i: k for i, (_, _, k) in plain_removal({i: t.encode() for i, t in texts.items()}, 100).items()}
    assert kept[1] == texts[1].encode() and got == sorted([*kept.items()] * 2)


def test_repeated_lines(spark, empty):
    texts = {1: "a\nb\nc\nd", 2: "x\na\nb\nc\nd\ny", 3: "a\nb", 4: None, 5: "", 6: "q\nq\nq\nq\nq", 7: "b\nc\nd\na\nb\nc"}
    got = {r.id: (r.n_lines, [tuple(x) for x in r.removed], r.text) for r in lines.remove_repeated_lines(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string"), min_words=0).collect()}
    assert got == {1: (4, [], texts[1]), 2: (6, [(1, 4)], "x\ny"), 3: (2, [], "a\nb"), 4: (0, [], None), 5: (1, [], ""),
                   6: (5, [(1, 4)], "q"), 7: (6, [(0, 6)], "")}
    assert lines.remove_repeated_lines(empty).count() == 0


def plain_lines(texts: dict[int, str], min_lines: int, max_words: int, min_words: int) -> dict[int, str]:
    seen, out = set(), {}
    for i in sorted(texts):
        text = texts[i].split("\n")
        gone = [False] * len(text)
        for a in range(len(text)):
            for b in range(a + 1, len(text) + 1):
                run = tuple(text[a:b])
                doubled = b - a in [min_lines << k for k in range(9)]
                if len(" ".join(run).split()) > max_words if b - a < min_lines else (
                        doubled and len(" ".join(run).split()) >= min_words):
                    gone[a:b] = [True] * (b - a) if run in seen else gone[a:b]
                    seen.add(run)
        out[i] = "\n".join(x for x, g in zip(text, gone) if not g)
    return out


def test_short_runs_of_many_words_are_removed(spark):
    long, half, rest = "w " * 50 + "end", "h " * 30, "r " * 21
    texts = {1: long, 2: f"own\n{long}", 3: f"{half}\n{rest}", 4: f"{half}\n{rest}\nown", 5: half, 6: "w " * 50,
             7: "w " * 50}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.id: r.text for r in lines.remove_repeated_lines(table).collect()}
    assert got == {**texts, 2: "own", 4: "own"}


def test_closing_lines_stay_unless_a_longer_copy_holds_them(spark):
    end = "}\n\n}\n}\n}\n}"
    body = "\n".join(f"call number {i} of the program" for i in range(3))
    texts = {1: f"one\n{body}\n{end}\n{body}", 2: f"two\n{end}", 3: f"three\n{body}\n{end}\n{body}"}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.id: r.text for r in lines.remove_repeated_lines(table).collect()}
    assert got == {1: f"one\n{body}\n{end}", 2: texts[2], 3: "three"}


@pytest.mark.parametrize("min_words", [0, 14])
@pytest.mark.parametrize("min_lines", [1, 3, 6])
def test_repeated_lines_of_random_texts(spark, min_lines, min_words):
    rng = np.random.default_rng(min_lines)
    pool = ["w%d " % i * int(rng.integers(0, 8)) for i in range(5)]
    texts = {i: "\n".join(rng.choice(pool, rng.integers(1, 9))) for i in range(40)}
    texts |= {i: texts[i - 40] + "\n" + texts[i - 20] + "\n" + texts[i - 30] for i in range(40, 50)}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    got = {r.id: r.text for r in lines.remove_repeated_lines(table, min_lines, max_words=11, min_words=min_words).collect()}
    assert got == plain_lines(texts, min_lines, 11, min_words)


@pytest.mark.parametrize("job, label, cut", [(toxicity.score_documents, "toxic", 0.95), (quality.score_documents, "quality", 0.95)])
def test_held_out_accuracy(spark, test_data_dir, job, label, cut):
    folder = f"{test_data_dir}/sf0.1"
    scored = job(spark, folder).toPandas()
    labels = spark.read.parquet(f"{folder}/labels.parquet").toPandas()
    assert scored["score"].between(0, 1).all() and scored["doc_id"].is_unique
    held = scored[scored["held_out"]].merge(labels, on="doc_id")
    right = held["predicted"] == held[label]
    assert len(held) > 500 and right.mean() > cut
    for value in (0, 1):
        assert right[held[label] == value].mean() > 0.8


def test_classifiers_on_odd_tables(docs, empty, spark):
    labels = spark.createDataFrame([(0, 1, 1), (7, 0, 0), (7, 0, 1), (8, None, None), (None, 1, 1)],
                                   "doc_id long, toxic int, quality int")
    for table, truth in ((docs, labels), (docs, labels.where("false")), (empty, labels)):
        for fit, score in ((toxicity.fit_toxicity, toxicity.toxicity_scores), (quality.fit_quality, quality.quality_scores)):
            got = score(table, fit(docs, truth)).collect()
            assert len(got) == table.count() and all(0 <= r.score <= 1 for r in got)
