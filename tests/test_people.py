"""Lines of a people file that are, or only look like, JSON objects.  All lines are made up."""

from flowtally.plans.people import parse_people, read_people_file

OBJECTS = {'{"age":2,"name":"b"}': (2, "b"), ' {"name":" Zoë ","age":null} ': (None, " Zoë "), '{}': (None, None),
           '{"age":"x","name":"c"}': (None, "c"), '{"age":5.5,"name":"d"}': (None, "d"), '{"team":{"a":[1]}}': (None, None)}
OTHERS = ['{"age":2,"name":"b"} junk', '{"age":2}] junk', "{'age':2}", '[{"age":2}]', '{"age":2},{"age":3}', "", "5", "null",
          '{"age":2', '{"age":2}]']


def test_only_single_objects_count(spark):
    lines = spark.createDataFrame([(x,) for x in [*OBJECTS, *OTHERS, None]], "line string")
    assert sorted(map(str, map(tuple, parse_people(lines).collect()))) == sorted(map(str, OBJECTS.values()))


def test_file_reports_other_lines(spark, scratch):
    lines = [x for x in [*OBJECTS, *OTHERS] if "x" not in x and "5" not in x]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(scratch)
    rows, malformed = read_people_file(spark, scratch)
    assert sorted(r.value for r in malformed.collect()) == sorted(x for x in lines if x in OTHERS)
    assert rows.columns == ["age", "name", "team"] and rows.count() == len(lines) - malformed.count()
