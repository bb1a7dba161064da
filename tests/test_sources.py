"""Readers and writers: exact round trips through real files."""

from emberline.plans import jobs
from emberline.sources import csv as csv_source
from emberline.sources import json as json_source
from emberline.sources import text as text_source


def test_text_round_trip_keeps_odd_lines(spark, scratch):
    # made-up lines: CRLF endings, inner CR, blank, all-space, tab, emoji
    data = [("a.txt", 1, "first\r"), ("a.txt", 2, ""), ("a.txt", 3, "   "), ("a.txt", 4, "x\ry"),
            ("b.txt", 1, "tab\there 😀"), ("b.txt", 2, "last\r\r")]
    df = spark.createDataFrame(data, "path string, line_no bigint, value string")
    path = scratch("text")
    text_source.write_text_files(df, path, "path", "line_no")
    got = sorted(r.value for r in text_source.read_text_lines(spark, path).collect())
    assert got == sorted(["first", "", "   ", "x\ry", "tab\there 😀", "last\r"])


def test_csv_inferred_types_and_values(spark, scratch):
    data = [(7999999999, 1.5, "a ", 3, 2.0), (None, None, "b,c", None, 1.0), (1, 2.0, None, 4, 0.5)]
    df = spark.createDataFrame(data, "id bigint, x double, s string, n int, y double")
    path = scratch("csv")
    csv_source.write_csv(df, path)
    back = csv_source.read_csv_inferred(spark, path)
    assert [(f.name, f.dataType.simpleString()) for f in back.schema.fields] == \
        [("id", "bigint"), ("x", "double"), ("s", "string"), ("n", "int"), ("y", "double")]
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_csv_strings_come_back_exactly(spark, scratch):
    odd = ["a\nb", "a\r\nb", "\n", '"', 'a"b\n"', "\\", 'a\\"', " x ", ",", "true", "2017-01-01", "\ttab"]
    df = spark.createDataFrame([(s, "true", "2017-01-01", "2017-01-01 10:00:00", 10 ** 12) for s in odd], "s string, t string, d string, m string, n long")
    path = scratch("csv")
    csv_source.write_csv(df, path)
    for back in (csv_source.read_csv_inferred(spark, path), csv_source.read_csv_with_schema(spark, path, df.schema)):
        assert back.dtypes == df.dtypes
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    plain = scratch("csv")
    csv_source.write_csv(df.filter("s LIKE '%x%'"), plain)
    assert csv_source.read_csv_inferred(spark, plain, line_breaks=False).first() == df.filter("s LIKE '%x%'").first()


def test_csv_schema_binds_by_position(spark, scratch):
    df = spark.createDataFrame([(1, "E1")], "a int, b string")
    path = scratch("csv-schema")
    csv_source.write_csv(df, path, header=["Call Number", "Unit ID"])
    schema = csv_source.FIRE_CALLS_SCHEMA
    two = type(schema)(schema.fields[:2])
    back = csv_source.read_csv_with_schema(spark, path, two)
    assert back.columns == ["CallNumber", "UnitID"] and back.first() == (1, "E1")
    assert all(f.nullable for f in back.schema.fields)


def test_json_lines_inferred_schema(spark, scratch):
    # made-up sales lines
    lines = ['{"b": 1, "a": "x"}', '{"a": "y", "c": 2.5}', '', '{"a": 1', '{"b": 3}']
    path = scratch("json")
    spark.createDataFrame([(v,) for v in lines], "value string").write.text(path)
    back = json_source.read_json_lines(spark, path)
    assert back.columns == ["_corrupt_record", "a", "b", "c"]
    assert dict((f.name, f.dataType.simpleString()) for f in back.schema.fields)["c"] == "double"
    got = back.collect()
    assert len(got) == 4
    assert [r.a for r in got if r._corrupt_record == '{"a": 1'] == [None]


def test_quarantine_job(spark, scratch):
    lines = ['{"a": 1}', 'not json', '', '[1, 2]', '{"a": 2}']
    src, clean, bad = scratch("q-in"), scratch("q-clean"), scratch("q-bad")
    spark.createDataFrame([(v,) for v in lines], "value string").write.text(src)
    jobs.quarantine_json_files(spark, src, clean, bad)
    assert sorted(r.value for r in spark.read.text(bad).collect()) == ["[1, 2]", "not json"]
    assert sorted(r.a for r in spark.read.parquet(clean).collect()) == [1, 2]


def test_strict_json_lines(spark, scratch):
    # made-up lines: an object with trailing text and an array of objects
    lines = ['{"b": 1, "a": "x"}', '{"a": "y"} trailing', '[{"a": "z"}, {"a": "w"}]', '', '{"b": 2}']
    path = scratch("json-strict")
    spark.createDataFrame([(v,) for v in lines], "value string").write.text(path)
    lenient = json_source.read_json_lines(spark, path).collect()
    strict = json_source.read_json_lines(spark, path, strict=True)
    assert strict.columns == ["_corrupt_record", "a", "b"]
    rows = strict.collect()
    assert len(lenient) == 5 and len(rows) == 4
    assert sorted(r._corrupt_record for r in rows if r._corrupt_record) == \
        ['[{"a": "z"}, {"a": "w"}]', '{"a": "y"} trailing']
    assert sorted(((r.a, r.b) for r in rows if not r._corrupt_record), key=lambda t: t[1]) == \
        [("x", 1), (None, 2)]


def test_strict_json_lines_without_bad_lines_has_no_corrupt_column(spark, scratch):
    path = scratch("json-clean")
    spark.createDataFrame([('{"a": 1}',), ('{"a": 2.5}',)], "value string").write.text(path)
    strict = json_source.read_json_lines(spark, path, strict=True)
    assert strict.columns == ["a"] and sorted(r.a for r in strict.collect()) == [1.0, 2.5]


def test_tables_from_the_catalog(spark, sf001):
    from emberline import reports
    spark.read.parquet(f"{sf001}/auction_bids.parquet").createOrReplaceTempView("auction_bids")
    from_catalog = reports.bids_per_item(spark, "catalog:")
    from_files = reports.bids_per_item(spark, sf001)
    assert from_catalog.exceptAll(from_files).count() == 0 and from_files.exceptAll(from_catalog).count() == 0


def test_exactly_one_object_per_line(spark):
    from emberline.sources.json import is_one_object
    # Made-up lines, most of them damaged on purpose.
    lines = {'{"a":1}': True, ' {"a":{"b":[1,2]}} ': True, '{}': True, '{"a":"x y"}': True, '{"a":"}{"}': True,
             '{"a":1}}': False, '{"a":1}]': False, '{"a":1} {"a":2}': False, '{"a":1},{"a":2}': False, '{"a":1},"b":2': False,
             '[{"a":1}]': False, '{"a":1} x': False, '{"a":': False, '5': False, 'null': False, '  ': False}
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    assert {r.value: r.ok for r in df.select("value", is_one_object(df["value"]).alias("ok")).collect()} == lines
