import numpy as np

from flowtally.operators.graph import connected_components, pagerank, undirected_edges

PAIRS = [("a", "b"), ("b", "c"), ("d", "e"), ("e", "e"), ("f", "a"), ("g", "h"), ("h", "i"), ("i", "g"),
         ("c", "j"), ("k", "k")]


def _nodes(spark):
    names = sorted({x for p in PAIRS for x in p} | {"z"})
    return spark.createDataFrame([(n,) for n in names], "node string"), names


def test_components_match_union_find(spark):
    nodes, names = _nodes(spark)
    pairs = spark.createDataFrame(PAIRS, "src string, dst string")
    got = {r.node: (r.component, r.size) for r in connected_components(nodes, undirected_edges(pairs)).collect()}
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in PAIRS:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in names:
        groups.setdefault(find(n), []).append(n)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    assert got == expected


def test_pagerank_matches_power_iteration(spark):
    nodes, names = _nodes(spark)
    edges = sorted({(a, b) for a, b in PAIRS if a != b})
    got = {r.node: r.rank for r in pagerank(nodes, spark.createDataFrame(edges, "src string, dst string")).collect()}
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    out = np.zeros(n)
    for a, _ in edges:
        out[idx[a]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = np.full(n, 0.15 / n + 0.85 * r[out == 0].sum() / n)
        for a, b in edges:
            nxt[idx[b]] += 0.85 * r[idx[a]] / out[idx[a]]
        r = nxt
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for name in names:
        assert abs(got[name] - r[idx[name]]) < 1e-9


def test_long_shuffled_path_is_one_component(spark):
    order = np.random.default_rng(3).permutation(1000).tolist()
    pairs = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    nodes = spark.range(1001).withColumnRenamed("id", "node")
    got = {r.node: (r.component, r.size) for r in connected_components(nodes, undirected_edges(pairs)).collect()}
    assert got == {**{n: (0, 1000) for n in range(1000)}, 1000: (1000, 1)}
