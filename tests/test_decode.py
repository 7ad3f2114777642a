import pytest
from pyspark.sql import functions as F

from meterflow.functions.readings import (
    READING_SAMPLE,
    READING_SCHEMA,
    decode_readings,
    device_id,
    encode_reading,
    int_key,
    schema_from_sample,
)

# Made-up payloads for the test, covering the kinds of dirt the decoder must handle.
CASES = [
    # payload, (name, score, time_ms, tags), corrupt
    ("close", (None, None, None, None), True),
    ('{"name":"a","score":5', (None, None, None, None), True),
    ('{"name":"a","score":55,"time":1000,"tags":{"host":', (None, None, None, None), True),
    ("", (None, None, None, None), False),
    ("  \r", (None, None, None, None), True),
    ('{"name":"a","score":1} x', (None, None, None, None), True),
    ('{"name":"a","score":1}\r\n', ("a", 1, None, None), False),
    ('{"name":"a","score":1,"time":1},"x":2', (None, None, None, None), True),
    ('{"name":"a","score":1,"time":1},{"_end":2}', (None, None, None, None), True),
    ('{"name":"a","score":1,"time":1}],"y":[1', (None, None, None, None), True),
    ('{"name":5,"score":1,"tags":{"host":["h"],"rack":null}}', (None, 1, None, (None, None, None)), True),
    ("null", (None, None, None, None), True),
    (None, (None, None, None, None), False),
    ("{}", (None, None, None, None), False),
    ('{"name":"a","score":55.5,"time":1000}', ("a", None, 1000, None), True),
    ('{"name":"a","score":"55","time":1000}', ("a", None, 1000, None), True),
    ('{"name":"a","score":55}', ("a", 55, None, None), False),
    ('{"Name":"a","score":55,"time":1000}', (None, 55, 1000, None), False),
    ('[{"name":"a","score":55,"time":1000}]', (None, None, None, None), True),
    ('{"name":"a","score":1,"time":1000,"tags":{"host":"h","dc":"x"}}', ("a", 1, 1000, ("h", None, None)), False),
    ('{"name":"a","score":null,"time":5}', ("a", None, 5, None), False),
    ('{"name":"a","tags":"str"}', ("a", None, None, None), True),
    ('{"name":"a","time":"x"}', ("a", None, None, None), True),
    ('{"name":" Ünï ","score":7,"time":1}', (" Ünï ", 7, 1, None), False),
    ('{"name":"far","time":999999999999999999}', ("far", None, None, None), False),
]


def test_decode_table(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(CASES)], "i int, value string")
    rows = {r["i"]: r for r in decode_readings(df, keep=["i"], corrupt="corrupt").collect()}
    assert len(rows) == len(CASES)
    for i, (payload, (name, score, ms, tags), corrupt) in enumerate(CASES):
        r = rows[i]
        got_ms = None if r["time"] is None else int(r["time"].timestamp() * 1000)
        got_tags = None if r["tags"] is None else tuple(r["tags"])
        assert (r["name"], r["score"], got_ms, got_tags) == (name, score, ms, tags), payload
        assert r["corrupt"] is corrupt, payload


def test_binary_payload_and_seconds_time(spark):
    df = spark.createDataFrame([(bytearray(b'{"name":"x","score":3,"time":1700000000}'),)], "value binary")
    r = decode_readings(df).first()
    assert r["name"] == "x"
    # a time sent in seconds is read as milliseconds: a 1970 instant
    assert r["time"].year == 1970


def test_schema_from_sample(spark):
    assert schema_from_sample(spark, READING_SAMPLE) == READING_SCHEMA


def test_encode_round_trip(spark):
    payloads = [
        '{"time":1000,"name":"a","score":5,"tags":{"host":"h","rack":"r","other":"o"}}',
        '{"name":"b","score":7,"time":2000}',
        '{"name":"c","score":7,"time":2000,"tags":{"dc":"x"}}',
        '{"name":"ä\\"q","score":-1,"time":3}',
        "{}",
    ]
    df = spark.createDataFrame([(p,) for p in payloads], "value string")
    decoded = decode_readings(df)
    enc = decoded.select(encode_reading().alias("json")).collect()
    assert [r.json for r in enc] == [
        '{"name":"a","score":5,"tags":{"host":"h","other":"o","rack":"r"},"time":1000}',
        '{"name":"b","score":7,"time":2000}',
        '{"name":"c","score":7,"tags":{},"time":2000}',
        '{"name":"ä\\"q","score":-1,"time":3}',
        "{}",
    ]
    again = decode_readings(spark.createDataFrame([(r.json,) for r in enc], "value string"))
    assert sorted(map(str, again.collect())) == sorted(map(str, decoded.collect()))


@pytest.mark.parametrize(
    "key,expected",
    [(b"\x00\x00\x00\x01", 1), (b"\x05\xf5\xe1\x00", 100000000), (b"\xff\xff\xff\xff", -1), (b"\x01\x02", None), (None, None)],
)
def test_device_id(spark, key, expected):
    df = spark.createDataFrame([(bytearray(key) if key is not None else None,)], "key binary")
    assert df.select(device_id("key").alias("d")).first().d == expected


def test_int_key_round_trip(spark):
    df = spark.range(1).select(F.lit(2**31 - 1).alias("k"))
    out = df.select(int_key("k").alias("b")).select(F.col("b"), device_id("b").alias("d")).first()
    assert bytes(out.b) == b"\x7f\xff\xff\xff" and out.d == 2**31 - 1


# Made-up payloads: none of them is exactly one JSON object.
NOT_ONE_OBJECT = ['{"name":"a"} {"name":"b"}', '{"name":"a"}}', '{"name":"a"} x}', "{'name':'a'}", '[{"name":"a"}]', "close"]


def test_only_one_whole_object_is_decoded(spark):
    from meterflow.functions.readings import decode_readings

    rows = decode_readings(spark.createDataFrame([(v,) for v in NOT_ONE_OBJECT], "value string"), corrupt="corrupt").collect()
    assert all(tuple(r) == (None, None, None, None, True) for r in rows)


def test_text_fields_hold_text_only(spark):
    from meterflow.functions.readings import decode_readings

    values = ['{"name":5,"score":1}', '{"name":{"x":1},"score":1}', '{"score":1,"tags":{"host":7,"rack":"r"}}']
    rows = decode_readings(spark.createDataFrame([(v,) for v in values], "value string"), corrupt="corrupt").collect()
    assert [r["name"] for r in rows] == [None] * 3 and all(r["corrupt"] and r["score"] == 1 for r in rows)
    assert rows[2]["tags"]["host"] is None and rows[2]["tags"]["rack"] == "r"


def test_far_event_times_stay_whole(spark):
    from pyspark.sql import functions as F

    from meterflow.functions.readings import decode_readings
    from meterflow.operators.filters import above, since

    far = 999_999_999_999_999
    readings = decode_readings(spark.createDataFrame([(f'{{"name":"a","score":60,"time":{far}}}',)], "value string"))
    assert above(readings).first()["_timestamp"] == far
    assert since(readings, 0).agg(F.count("*")).first()[0] == 1
