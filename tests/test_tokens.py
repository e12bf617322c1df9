from flowtally.operators.text import tokenize, word_count

# Lines and the tokens a single-space split gives them.
CASES = [
    ("a b", ["a", "b"]),
    ("a  b ", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("", [""]),
    ("  ", []),
    ("a\tb A,", ["a\tb", "A,"]),
    ("x\r", ["x\r"]),
    ("ﬁle  Ok ok", ["ﬁle", "", "Ok", "ok"]),
]


def test_token_edge_cases(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(CASES)], "id int, value string")
    got = {}
    for row in tokenize(df, keep=["id"], with_position=True).collect():
        got.setdefault(row.id, []).append((row.position, row.word))
    for i, (_, expected) in enumerate(CASES):
        assert [w for _, w in sorted(got.get(i, []))] == expected, CASES[i]


def test_word_count_law(spark):
    df = spark.createDataFrame([(line,) for line, _ in CASES], "value string")
    counts = {r.word: r.n for r in word_count(df).collect()}
    assert sum(counts.values()) == sum(len(t) for _, t in CASES)
    assert counts[""] == 4
