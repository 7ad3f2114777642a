from meterflow.operators.json_batches import (
    batch_name_counts,
    batch_threshold,
    infer_and_parse,
    schema_drift,
)
from pyspark.sql import functions as F

T0 = 1772438400000  # 2026-03-02 08:00:00 UTC


def lines(spark, rows):
    """rows: (arrival offset ms, text); the payloads in these tests are made up."""
    df = spark.createDataFrame([(T0 + ms, v) for ms, v in rows], "ms long, value string")
    return df.select(F.timestamp_millis("ms").alias("timestamp"), "value")


def test_inferred_schema_widens_like_read_json(spark):
    df = lines(spark, [(0, '{"name":"a","score":5,"time":1}'), (1, '{"name":"b","score":55.0,"unit":"pct"}'), (2, "close"), (3, '[{"name":"c"},{"name":"d","score":"x"}]')])
    out = infer_and_parse(df, keep=["timestamp"])
    types = dict(out.dtypes)
    assert types["score"] == "string" and types["unit"] == "string" and types["time"] == "bigint"
    rows = out.collect()
    assert sorted(str(r.name) for r in rows) == ["None", "a", "b", "c", "d"]
    assert [r._corrupt_record for r in rows if r.name is None] == ["close"]


def test_batch_threshold_numbers_only(spark):
    df = lines(spark, [
        (0, '{"name":"a","score":51,"time":7,"tags":{"host":"h"}}'),
        (1, '{"name":"a","score":55.0,"time":8}'),
        (2, '{"name":"a","score":50,"time":9}'),
        (3, '[{"name":"b","score":99,"time":1},{"name":"b","score":1,"time":2}, 3]'),
        (11000, '{"name":"c","score":60,"time":3}'),
        (12000, "close"),
    ])
    got = sorted((r.batch_start.second, r.metric, r._value, r._timestamp, r.host) for r in batch_threshold(df).collect())
    assert got == [(0, "a", 51.0, 7, "h"), (0, "a", 55.0, 8, None), (0, "b", 99.0, 1, None), (10, "c", 60.0, 3, None)]


def test_batch_name_counts(spark):
    df = lines(spark, [
        (0, ' {"name":"a"}\r'),
        (1, "hello"),
        (2, "   "),
        (3, '[{"name":"a"},{"name":"b"}]'),
        (4, '{"name":"a"'),
        (6000, "ping"),
        (6001, '{"Name":"x"}'),
    ])
    got = sorted(((r.batch_start.second, r.name, r.total) for r in batch_name_counts(df).collect()), key=str)
    # the second batch has no object with a name field, so it yields nothing
    assert got == sorted([(0, "a", 2), (0, "b", 1), (0, None, 2)], key=str)


def test_schema_drift(spark):
    df = lines(spark, [
        (0, '{"name":"a","score":55.0,"unit":"pct"}'),
        (1, '{"score":5,"name":"a","time":1}'),
        (2, "close"),
        (3, ""),
        (4, '[{"x":1,"score":1e2},{"y":2}]'),
        (10000, "close"),
    ])
    got = {r.batch_start.second: r for r in schema_drift(df).collect()}
    b0 = got[0]
    assert (b0.messages, b0.objects, b0.non_json, b0.decimal_scores) == (5, 4, 2, 2)
    assert b0.fields == ["name", "score", "time", "unit", "x", "y"]
    b1 = got[10]
    assert (b1.messages, b1.objects, b1.fields, b1.non_json, b1.decimal_scores) == (1, 0, [], 1, 0)


def test_inference_with_unusual_field_names(spark):
    df = lines(spark, [(0, '{"my field":1,"a:b":"x","n":{"x y":[{"z":1}]}}'), (1, '{"a.b":3}')])
    out = infer_and_parse(df).drop("_corrupt_record")
    assert dict(out.dtypes) == {"a.b": "bigint", "a:b": "string", "my field": "bigint", "n": "struct<x y:array<struct<z:bigint>>>"}
    assert sorted(str(r["my field"]) for r in out.collect()) == ["1", "None"]


def test_inferred_names_that_differ_in_case_can_be_written(spark, tmp_path):
    from meterflow.operators.json_batches import infer_and_parse

    values = ['{"name":"a","tags":{"Host":1}}', '{"Name":"b","tags":{"host":2}}', "close"]
    infer_and_parse(spark.createDataFrame([(v,) for v in values], "value string")).write.parquet(str(tmp_path / "out"))
    rows = spark.read.parquet(str(tmp_path / "out"))
    assert {"name", "Name_2"} <= set(rows.columns) and rows.count() == 3
