"""Edges of the monitoring jobs on small made-up inputs."""

import datetime as dt

from pyspark.sql import functions as F

from meterflow.operators import baseline, episodes, replays

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def since_start(ts):
    return None if ts is None else (ts.astimezone(dt.timezone.utc) - T0).total_seconds()


def test_a_silence_is_longer_than_the_gap(spark):
    rows = [(1, at(0)), (1, at(0)), (1, at(300)), (1, at(600) + dt.timedelta(milliseconds=1)), (2, at(10)), (None, at(700))]
    found = episodes.silences(spark.createDataFrame(rows, "device int, timestamp timestamp"), F.col("device")).collect()
    got = sorted((r["device_id"], since_start(r["silent_from"]), since_start(r["silent_until"]), r["silent_ms"]) for r in found)
    assert got == [(1, 300.0, 600.001, 300_001), (2, 10.0, None, 690_000)]
    none = spark.createDataFrame([], "device int, timestamp timestamp")
    assert episodes.silences(none, F.col("device")).count() == 0


def test_a_baseline_needs_ten_windows(spark):
    def windows(n):
        return [("h", f"{n}", at(10 * i), at(10 * i + 10), 5.0) for i in range(n)] + [("h", f"{n}", at(3600), at(3610), 7.0)]

    rows = [*windows(9), *windows(10), ("h", None, at(0), at(10), 9.0)]
    df = spark.createDataFrame(rows, "host string, name string, start timestamp, end timestamp, score_avg double")
    assert [(r["name"], r["baseline_avg"], r["band"]) for r in baseline.deviations(df, "host", "name").collect()] == [("10", 5.0, 1.0)]
    # One hour later to the second the first window still counts; one second more and it doesn't.
    later = df.where("name = '10'").withColumn("start", F.when(F.col("score_avg") == 7, F.lit(at(3601))).otherwise(F.col("start")))
    assert baseline.deviations(later, "host", "name").count() == 0


def test_incidents_end_at_a_window_without_an_alert(spark):
    rows = [(n, at(10 * i), at(10 * i + 10), s) for n in ("a", None) for i, s in ((0, 40.0), (1, 50.0), (2, 50.0), (4, 30.0))]
    found = episodes.incidents(spark.createDataFrame(rows, "name string, start timestamp, end timestamp, score_avg double")).collect()
    got = {(r["name"], since_start(r["start"])): (since_start(r["end"]), r["windows"], r["peak_avg"], since_start(r["peak_start"])) for r in found}
    assert got == {(n, s): v for n in ("a", None) for s, v in ((0, (30, 3, 50.0, 10)), (40, (50, 1, 30.0, 40)))}


def test_batches_are_judged_by_the_mark_of_two_batches_before(spark):
    rows = [(at(0), at(0), 1), (at(60), at(100), 2), (at(120), at(1), 3), (at(300), at(80), 4), (at(301), None, 5), (at(360), at(80), 6)]
    df = spark.createDataFrame([(*r, "a", 9) for r in rows], "timestamp timestamp, time timestamp, offset int, name string, score int")
    judged = {r["offset"]: (since_start(r["watermark"]), r["refused"]) for r in replays.judged_by_batch(df).collect()}
    assert judged == {1: (None, False), 2: (None, False), 3: (-5, False), 4: (95, True), 6: (95, True)}
