import datetime as dt

from pyspark.sql import functions as F

from meterflow.functions.readings import decode_readings
from meterflow.operators import aggregates as agg
from meterflow.operators import alerts as al
from meterflow.operators import filters, traffic

UTC = dt.timezone.utc


def readings(spark, rows):
    """rows: (name, score, time_ms, host, rack)."""
    df = spark.createDataFrame(rows, "name string, score long, t long, host string, rack string")
    payload = F.to_json(
        F.struct("name", "score", F.struct("host", F.lit("o").alias("other"), "rack").alias("tags"), F.col("t").alias("time"))
    )
    return decode_readings(df.select(payload.alias("value")))


def test_threshold_boundaries(spark):
    r = readings(spark, [("a", 50, 1, "h", "r"), ("a", 51, 2, "h", None), ("a", None, 3, "h", "r")])
    out = filters.above(r, 50).collect()
    assert [(x.metric, x._value, x._timestamp, x.host, x.rack) for x in out] == [("a", 51, 2, "h", None)]
    host = filters.above(r, 50, ("host",), prefix="tags_")
    assert host.columns == ["metric", "_value", "_timestamp", "tags_host"]


def test_range_points_boundaries_and_seconds(spark):
    r = readings(spark, [("a", s, 1999, "h", "r") for s in (1, 2, 99, 100)])
    out = filters.to_points(r).collect()
    assert sorted(x.value for x in out) == [2, 99]
    assert {x.timestamp for x in out} == {1}


def test_since_cutoff(spark):
    cutoff = 1465376157017
    r = readings(spark, [("a", 1, cutoff, "h", "r"), ("a", 1, cutoff - 1, "h", "r"), ("b", 1, None, "h", "r")])
    out = agg.count_since(r, cutoff).collect()
    assert [(x.name, x.total) for x in out] == [("a", 1)]
    aware = dt.datetime.fromtimestamp(cutoff / 1000, UTC)
    assert agg.count_since(r, aware).count() == 1


def test_counts_keep_null_group(spark):
    df = spark.createDataFrame([("close",), ('{"name":"a"}',), ('{"name":"a"}',), (None,)], "value string")
    r = decode_readings(df)
    assert agg.count_all(r).first().total == 4
    got = {(x.name, x.total) for x in agg.count_by(r, "name").collect()}
    assert got == {("a", 2), (None, 2)}


def test_tumbling_window_bounds(spark):
    r = readings(spark, [("a", 10, 0, "h", "r"), ("a", 20, 9999, "h", "r"), ("a", 30, 10000, "h", "r"), ("a", 5, None, "h", "r")])
    out = agg.window_avg(r, "10 seconds", by="name").orderBy("start").collect()
    assert [(x.start.replace(tzinfo=None), x.score_avg) for x in out] == [
        (dt.datetime(1970, 1, 1, 0, 0, 0), 15.0),
        (dt.datetime(1970, 1, 1, 0, 0, 10), 30.0),
    ]


def test_all_null_scores_give_null_mean_and_no_alert(spark):
    r = readings(spark, [("a", None, 1000, "h", "r")])
    w = agg.window_avg(r, "10 seconds", by="name")
    assert w.first().score_avg is None
    assert al.alerts(w, 30).count() == 0


def test_alert_threshold(spark):
    r = readings(spark, [("a", 29, 1000, "h", "r"), ("a", 30, 2000, "h", "r"), ("b", 29, 1000, "h", "r"), ("b", 31, 2000, "h", "r")])
    out = al.alerts(agg.window_avg(r, "10 seconds", by="name"), 30).collect()
    assert [(x.key, x.score_avg) for x in out] == [("b", 30.0)]
    assert out[0].value == "{1970-01-01 00:00:00, 1970-01-01 00:00:10, b, 30.0}"


def test_sliding_counts_and_bursts(spark):
    r = readings(spark, [("a", 1, 6000, "h", "r"), ("a", 1, 7000, "h", "r"), (None, 1, 7000, "h", "r"), ("b", 1, 12000, "h", "r")])
    sc = agg.window_count(r, "10 seconds", "5 seconds", by="name")
    got = {(x.name, x.start.second, x.c_count) for x in sc.collect()}
    assert got == {("a", 0, 2), ("a", 5, 2), (None, 0, 0), (None, 5, 0), ("b", 5, 1), ("b", 10, 1)}
    assert {(x.name, x.start.second) for x in al.bursts(sc, 2).collect()} == {("a", 0), ("a", 5)}


def test_closed_windows(spark):
    r = readings(spark, [("a", 40, 1000, "h", "r"), ("b", 40, 12000, "h", "r"), ("c", 40, 16000, "h", "r")])
    w = agg.window_avg(r, "10 seconds", by="name", with_last="last_time")
    # watermark = 16 s - 5 s = 11 s: only [0, 10) is closed
    assert [x.name for x in al.closed_windows(w, 5000).collect()] == ["a"]


def test_argument_errors(spark, tmp_path):
    import pytest

    from meterflow.streaming.sinks import to_json_files

    r = readings(spark, [("a", 40, 1000, "h", "r")])
    with pytest.raises(ValueError):
        al.alerts(agg.window_avg(r, "10 seconds", by="name"), 30, form="xml")
    with pytest.raises(ValueError):
        filters.since(r, dt.datetime(2026, 3, 2))  # a naive datetime has no instant
    stream = spark.readStream.format("rate").load()
    with pytest.raises(ValueError):
        to_json_files(stream, "", str(tmp_path / "ckpt"))


def test_repeated_messages_are_found_before_anything_is_decoded(spark, capsys):
    good, late = b'{"name":"a","score":1,"time":1}', b'{"name":"a","score":1,"time":2}'  # made-up messages
    device = b"\x00\x00\x00\x07"
    sent = [(device, good, 0, 1), (device, good, 0, 1), (device, good, 1, 1), (None, good, 0, 2), (None, good, 0, 3)]
    once_or_untimed = [(device, late, 0, 4), (None, late, 0, 5), (device, b"close", 0, 6), (device, b"close", 0, 7), (device, None, 0, 8), (device, None, 0, 9)]
    out = traffic.redelivered(spark.createDataFrame(sent + once_or_untimed, "key binary, value binary, partition int, offset long"))
    out.explain()
    plan = capsys.readouterr().out
    assert plan.count("Generate inline") == 1 and plan.index("Generate inline") < plan.index("HashAggregate")
    assert sorted(map(tuple, out.collect()), key=str) == [(7, good.decode(), 3, 2), (None, good.decode(), 2, 2)]
