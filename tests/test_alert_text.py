import datetime as dt
import json

from pyspark.sql import functions as F

from meterflow.functions.alerts import alert_json, alert_text, parse_alert


def _row(spark, name, avg):
    return spark.range(1).select(
        F.timestamp_millis(F.lit(1772438400000)).alias("s"),
        F.timestamp_millis(F.lit(1772438410000)).alias("e"),
        F.lit(name).cast("string").alias("n"),
        F.lit(avg).cast("double").alias("a"),
    )


def test_text_and_json_forms(spark):
    df = _row(spark, "cpu_idle", 40.5)
    r = df.select(alert_text("s", "e", "n", "a").alias("t"), alert_json("s", "e", "n", "a").alias("j")).first()
    assert r.t == "{2026-03-02 08:00:00, 2026-03-02 08:00:10, cpu_idle, 40.5}"
    assert json.loads(r.j) == {"start": "2026-03-02T08:00:00.000Z", "end": "2026-03-02T08:00:10.000Z", "name": "cpu_idle", "score_avg": 40.5}
    nul = _row(spark, None, 30.0).select(alert_text("s", "e", "n", "a").alias("t"), alert_json("s", "e", "n", "a").alias("j")).first()
    assert nul.t == "{2026-03-02 08:00:00, 2026-03-02 08:00:10, null, 30.0}"
    assert "name" not in json.loads(nul.j)


def test_text_is_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        t = _row(spark, "x", 1.0).select(alert_text("s", "e", "n", "a").alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert t.startswith("{2026-03-02 08:00:00, 2026-03-02 08:00:10")


def test_parse_both_forms_and_junk(spark):
    # made-up alert records in both forms, plus junk
    values = [
        "{2026-03-02 08:00:00, 2026-03-02 08:00:10, cpu_idle, 40.5}",
        "  {2026-03-02 08:00:00,2026-03-02 08:00:10,  null , 31}  ",
        '{"start":"2026-03-02T08:00:00.000Z","end":"2026-03-02T08:00:10.000Z","name":"cpu_sys","score_avg":120.25}',
        "[1772438400000,1772438410000,cpu_sys,31.9]",
        "garbage",
        None,
    ]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select(parse_alert("v").alias("p")).select("p.*").collect()
    start = dt.datetime(2026, 3, 2, 8, 0, 0)
    assert (out[0].window_start, out[0].name, out[0].score_avg, out[0].parsed) == (start, "cpu_idle", 40.5, True)
    assert (out[1].name, out[1].score_avg, out[1].parsed) == (None, 31.0, True)
    assert (out[2].window_end, out[2].name, out[2].score_avg) == (dt.datetime(2026, 3, 2, 8, 0, 10), "cpu_sys", 120.25)
    for r in out[3:]:
        assert r.parsed is False and r.window_start is None and r.name is None and r.score_avg is None


def test_json_alert_round_trip(spark):
    df = _row(spark, "m", 33.25)
    back = df.select(parse_alert(alert_json("s", "e", "n", "a")).alias("p"), "s", "e", "n", "a").collect()[0]
    assert (back.p.window_start, back.p.window_end, back.p.name, back.p.score_avg) == (back.s, back.e, back.n, back.a)


def test_parse_edge_cases(spark):
    values = [
        "{2026-03-02 08:00:00, 2026-03-02 08:00:10, a, b, 31.5}",  # a name holding a comma
        '{"start":"2026-03-02T08:00:00.000Z","end":"2026-03-02T08:00:10.000Z","score_avg":44,"extra":1}',
        '{"start":"2026-03-02T08:00:00.000Z","end":"2026-03-02T08:00:10.000Z","name":"x"}',
        "{2026-03-02 08:00:00, 2026-03-02 08:00:10, x, abc}",
        "{2026-13-02 08:00:00, 2026-03-02 08:00:10, x, 31.5}",
    ]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select(parse_alert("v").alias("p")).select("p.*").collect()
    assert (out[0].name, out[0].score_avg, out[0].parsed) == ("a, b", 31.5, True)
    assert (out[1].name, out[1].score_avg, out[1].parsed) == (None, 44.0, True)
    assert [r.parsed for r in out[2:]] == [False, False, False]
