from flowtally.sources.files import file_heads

# Lines with the characters a naive writer mangles.
LINES = ["", "  ", "#x", "a,b", 'a"b', "tab\there", "cr\r", "ünï ﬁ 😀", "   lead", "trail  ", "\\x", "x;y"]


def test_heads_replace_malformed_bytes(spark):
    rows = [("odd", bytearray(b"\x00a\x00b\x00")), ("surrogate", bytearray(b"\xd8\x00\x00a")),
            ("bom", bytearray(b"\xfe\xff\x00a")), ("empty", bytearray(b""))]
    df = spark.createDataFrame(rows, "path string, content binary")
    got = {r.path: r.text for r in file_heads(df).collect()}
    assert got == {"odd": "ab�", "surrogate": "�a", "bom": "﻿a", "empty": ""}


def test_people_file_reports_malformed_lines(spark, scratch):
    from flowtally.plans.people import people_rows_text, read_people_reporting

    # Made-up people lines, two of them deliberately broken.
    lines = ['{"name":"Ari","age":30}', '{"age":12}', '{"name": "Bo", "age": 4', "not json", '{"name":" Zoë ","team":"x"}']
    spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.text(f"{scratch}/in")
    rows = read_people_reporting(spark, f"{scratch}/in", f"{scratch}/bad")
    assert rows.columns == ["age", "name", "team"]
    assert sorted(r.value for r in people_rows_text(rows).collect()) == ["12;null;null", "30;Ari;null", "null; Zoë ;x"]
    assert sorted(r.value for r in spark.read.text(f"{scratch}/bad").collect()) == sorted(['{"name": "Bo", "age": 4', "not json"])
