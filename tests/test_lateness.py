import random

from pyspark.sql import functions as F

from meterflow.operators.lateness import late_readings

BASE_US = 1_772_438_400_000_000


def brute(rows, delay_us=5_000_000):
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0], rows[i][1], rows[i][2]))
    out = []
    for pos, i in enumerate(order):
        b, p, o, t = rows[i]
        if t is None:
            continue
        key = (b, p, o)
        before = [rows[j][3] for j in order[:pos] if (rows[j][0], rows[j][1], rows[j][2]) < key and rows[j][3] is not None]
        if before and max(before) - t > delay_us:
            out.append((p, o, t, b, (max(before) - t) // 1000))
    return sorted(out)


def make(spark, rows):
    df = spark.createDataFrame(
        [(b, p, o, t) for b, p, o, t in rows], "b long, partition int, offset long, t long"
    )
    return df.select(
        F.timestamp_micros("b").alias("timestamp"),
        "partition",
        "offset",
        F.timestamp_micros("t").alias("time"),
    )


def run(spark, rows, parts):
    got = late_readings(make(spark, rows), 5000, partitions=parts).select(
        "partition", "offset", F.unix_micros("time").alias("t"), F.unix_micros("broker_ts").alias("b"), "behind_ms"
    )
    return sorted(tuple(r) for r in got.collect())


def test_against_brute_force_with_odd_rows(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        b = BASE_US + i * 100_000
        lag = rng.choice([0, 0, 0, 0, 6_000_000, 20_000_000, 900_000_000])
        t = None if rng.random() < 0.05 else b - lag - rng.randint(0, 200_000)
        rows.append((b, rng.randint(0, 3), i, t))
    # exact copies (a replay), a tie on broker time across partitions, a hot burst
    rows += [rows[10], rows[10], rows[300]]
    rows += [(BASE_US + 50 * 100_000, 9, 10_000 + k, BASE_US - 60_000_000) for k in range(40)]
    expected = brute(rows)
    assert expected, "the case must contain late rows"
    for parts in (1, 3, 8):
        assert run(spark, rows, parts) == expected


def test_first_reading_is_never_late(spark):
    rows = [(BASE_US, 0, 0, BASE_US - 100_000_000), (BASE_US + 1, 0, 1, BASE_US - 100_000_000)]
    assert run(spark, rows, 2) == []


def test_exactly_five_seconds_is_not_late(spark):
    rows = [(BASE_US, 0, 0, BASE_US), (BASE_US + 1, 0, 1, BASE_US - 5_000_000), (BASE_US + 2, 0, 2, BASE_US - 5_001_000)]
    assert [r[1] for r in run(spark, rows, 2)] == [2]
