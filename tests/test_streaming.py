import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from meterflow.operators import aggregates as agg
from meterflow.operators import filters
from meterflow.streaming import jobs, sinks
from meterflow.streaming.per_batch import as_readings, per_batch, per_batch_sql

T0_MS = 1_700_000_000_000  # a 10-second-aligned epoch millisecond


def reading(name, t, score):
    return f'{{"name":"{name}","score":{score},"time":{T0_MS + t * 1000}}}'


def write_batches(folder, batches):
    """One text file per micro-batch, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    now = time.time() - 1000
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"batch-{i:03d}.txt")
        with open(path, "w", encoding="utf-8") as f:
            f.write("\n".join(rows) + "\n")
        os.utime(path, (now + i * 10, now + i * 10))


# A made-up stream of readings: (name, seconds after T0, score) per micro-batch.
SCRIPT = [
    [reading("a", 1, 40), reading("b", 2, 10)],
    [reading("a", 3, 0), reading("b", 4, 50)],
    [reading("a", 16, 90)],
    [reading("b", 5, 60)],
    [reading("b", 6, 99), reading("a", 17, 30)],
]


def collect_batches(spark, df, mode, tmp_path, name):
    out = str(tmp_path / f"{name}-out")
    q = jobs.run_available(sinks.to_table(df, out, str(tmp_path / f"{name}-ckpt"), mode))
    rows = spark.read.option("basePath", out).parquet(out + "/batch=*").collect()
    per_batch = {}
    for r in rows:
        per_batch.setdefault(r["batch"], []).append(r)
    return per_batch, q


def stream(spark, folder):
    return spark.readStream.option("maxFilesPerTrigger", 1).text(folder)


def rel(ts):
    return int(ts.timestamp()) - T0_MS // 1000


def test_scripted_alerts_update_and_append(spark, tmp_path):
    src = str(tmp_path / "src")
    write_batches(src, SCRIPT)
    update, q = collect_batches(spark, jobs.window_alerts(jobs.decoded(stream(spark, src))), "update", tmp_path, "upd")
    got = {b: sorted((r.key, rel(r.window_start), r.score_avg) for r in rows) for b, rows in update.items() if rows}
    assert got == {0: [("a", 0, 40.0)], 1: [("b", 0, 30.0)], 2: [("a", 10, 90.0)], 3: [("b", 0, 40.0)], 4: [("a", 10, 60.0)]}
    # (b, 6 s, 99) arrives in batch 4 behind the 11-second watermark: dropped, with no side output
    dropped = {p["batchId"]: p["stateOperators"][0]["numRowsDroppedByWatermark"] for p in q.recentProgress if p["stateOperators"]}
    assert dropped[4] == 1 and sum(dropped.values()) == 1

    append, _ = collect_batches(spark, jobs.window_alerts(jobs.decoded(stream(spark, src))), "append", tmp_path, "app")
    emitted = sorted((r.key, rel(r.window_start), r.score_avg) for rows in append.values() for r in rows)
    assert emitted == [("b", 0, 40.0)]


def test_scripted_sliding_bursts(spark, tmp_path):
    src = str(tmp_path / "src")
    write_batches(src, SCRIPT)
    per_batch, _ = collect_batches(spark, jobs.name_bursts(jobs.decoded(stream(spark, src))), "update", tmp_path, "bursts")
    got = {b: sorted((r.name, rel(r.start), r.c_count) for r in rows) for b, rows in per_batch.items() if rows}
    assert got == {
        1: [("a", -5, 2), ("a", 0, 2), ("b", -5, 2), ("b", 0, 2)],
        3: [("b", 0, 3)],
        4: [("a", 10, 2), ("a", 15, 2), ("b", 0, 4), ("b", 5, 2)],
    }


def test_restart_resumes_window_state(spark, tmp_path):
    src = str(tmp_path / "src")
    out = str(tmp_path / "out")
    ckpt = str(tmp_path / "ckpt")
    write_batches(src, [[reading("a", 1, 40)]])

    def run():
        means = jobs.window_means(jobs.decoded(stream(spark, src)))
        jobs.run_available(sinks.to_table(means, out, ckpt, "update"))

    run()
    path = os.path.join(src, "batch-001.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write(reading("a", 2, 60) + "\n")
    run()
    final = sinks.read_updated(spark, out, ["name", "window_start"]).collect()
    assert [(r.name, r.score_avg) for r in final] == [("a", 50.0)]


def test_stream_equals_batch(spark, tmp_path, data_dir):
    from meterflow.plans import readings as batch_jobs
    from meterflow.sources.tables import replay_table

    folder = os.path.join(data_dir, "odd")
    decoded = jobs.decoded(replay_table(spark, folder, "kafka_readings").select("value"))
    out = str(tmp_path / "counts")
    jobs.run_available(sinks.to_table(agg.count_by(decoded, "name"), out, str(tmp_path / "ckpt"), "complete"))
    streamed = sorted(map(tuple, sinks.read_complete(spark, out).collect()), key=str)
    assert streamed == sorted(map(tuple, batch_jobs.count_by_name(spark, folder).collect()), key=str)


def test_per_batch_sql_skips_or_fails(spark, tmp_path):
    src = str(tmp_path / "src")
    write_batches(src, [
        ['{"name":"a","score":51,"time":1}', '{"name":"a","score":7,"time":2}'],
        ["close", "junk"],
        ['{"name":"b","score":99.5}'],
    ])
    out = str(tmp_path / "out")
    sql = "select name, score from readings where score > 50"
    counts = "select name, count(*) as total from readings group by name"

    def keep(result, batch_id):
        sinks.write_batch(result.withColumn("batch_id", F.lit(batch_id)), batch_id, out)

    writer = stream(spark, src).writeStream.foreachBatch(per_batch_sql(sql, keep)).option("checkpointLocation", str(tmp_path / "c1"))
    jobs.run_available(writer)
    # each batch has its own inferred schema (score is BIGINT in batch 0, DOUBLE in batch 2)
    assert sorted(os.listdir(out)) == ["batch=0", "batch=2"]
    got = [(r.batch_id, r.name, float(r.score)) for b in (0, 2) for r in spark.read.parquet(f"{out}/batch={b}").collect()]
    assert got == [(0, "a", 51.0), (2, "b", 99.5)]

    failing = stream(spark, src).writeStream.foreachBatch(per_batch_sql(sql, lambda r, b: r.count(), on_error="fail"))
    with pytest.raises((RuntimeError, StreamingQueryException)):
        jobs.run_available(failing.option("checkpointLocation", str(tmp_path / "c2")))
    with pytest.raises(ValueError):
        per_batch_sql(sql, keep, on_error="ignore")

    # lines that are not JSON count under the null name, as read.json reads them; a batch
    # with no JSON object has no name column, so its SQL fails and the batch is skipped
    mixed = str(tmp_path / "mixed")
    write_batches(mixed, [['{"name":"a"}', "close", "junk", "  "], ["close"]])
    totals = {}
    count_writer = stream(spark, mixed).writeStream.foreachBatch(
        per_batch_sql(counts, lambda r, b: totals.update({(b, x.name): x.total for x in r.collect()}))
    )
    jobs.run_available(count_writer.option("checkpointLocation", str(tmp_path / "c3")))
    assert totals == {(0, "a"): 1, (0, None): 2}


def test_loader_is_idempotent(spark, tmp_path):
    rows = [
        (0, 0, '{"name":"a","score":5,"time":1000,"tags":{"host":"h"}}'),
        (0, 1, "close"),
        (0, 1, "close"),  # consumer replay: same record twice
        (0, 2, '{"name":"a","score":55.5,"time":1000}'),
        (1, 0, '{"score":5,"time":1000}'),
        (1, 1, None),
    ]
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    src = str(tmp_path / "records")
    df = spark.createDataFrame(
        [(bytearray(b"\x00\x00\x00\x07"), None if v is None else bytearray(v.encode()), p, o) for p, o, v in rows],
        "key binary, value binary, partition int, offset long",
    ).withColumn("timestamp", F.timestamp_millis(F.lit(T0_MS)))
    df.write.parquet(src + "/part1")
    readings, quarantine, ckpt = (str(tmp_path / n) for n in ("readings", "quarantine", "ckpt"))

    def run():
        s = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
        jobs.run_available(jobs.loader_writer(s, readings, quarantine, ckpt))

    run()
    # the same records replayed in a later file load nothing new
    df.write.parquet(src + "/part2")
    run()
    r = jobs.read_loaded(spark, readings).collect()
    q = sorted((x.partition, x.offset, x.reason) for x in jobs.read_loaded(spark, quarantine).collect())
    assert [(x.partition, x.offset, x.device_id, x.host) for x in r] == [(0, 0, 7, "h")]
    assert q == [(0, 1, "not_object"), (0, 2, "bad_type"), (1, 0, "missing_field"), (1, 1, "not_object")]


def test_alert_upsert_replay_is_stable(spark, tmp_path):
    recs = [
        (0, 0, 1, "{2026-03-02 08:00:00, 2026-03-02 08:00:10, a, 40.5}"),
        (0, 1, 2, "{2026-03-02 08:00:00, 2026-03-02 08:00:10, a, 35.0}"),
        (1, 0, 2, '{"start":"2026-03-02T08:00:00.000Z","end":"2026-03-02T08:00:10.000Z","name":"a","score_avg":50.0}'),
        (2, 0, 3, "garbage"),
    ]
    df = spark.createDataFrame(
        [(bytearray(b"a"), bytearray(v.encode()), p, o, T0_MS + ts) for p, o, ts, v in recs],
        "key binary, value binary, partition int, offset long, ms long",
    ).select("key", "value", "partition", "offset", F.timestamp_millis("ms").alias("timestamp"))
    src = str(tmp_path / "alerts")
    df.write.parquet(src + "/a")
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")

    def run():
        s = spark.readStream.schema(df.schema).option("recursiveFileLookup", "true").parquet(src)
        jobs.run_available(jobs.alert_upsert_writer(s, table, ckpt))
        return [(r.name, r.score_avg, r.partition, r.offset) for r in jobs.read_upserted(spark, table).collect()]

    first = run()
    assert first == [("a", 50.0, 1, 0)]
    df.write.parquet(src + "/b")
    assert run() == first


def test_window_state_in_rocksdb(spark, tmp_path):
    from meterflow.session import ROCKSDB_STATE_STORE, streaming_defaults

    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    src = str(tmp_path / "src")
    write_batches(src, SCRIPT[:2])
    try:
        streaming_defaults(spark)
        assert spark.conf.get(key) == ROCKSDB_STATE_STORE
        out = str(tmp_path / "out")
        jobs.run_available(sinks.to_table(jobs.window_means(jobs.decoded(stream(spark, src))), out, str(tmp_path / "ckpt"), "update"))
        final = {(r.name, r.score_avg) for r in sinks.read_updated(spark, out, ["name", "window_start"]).collect()}
        assert final == {("a", 20.0), ("b", 30.0)}
    finally:
        if before:
            spark.conf.set(key, before)
        else:
            spark.conf.unset(key)


@pytest.mark.parametrize("job", ["threshold_flat_tags", "tumbling_avg_by_name", "sliding_count"])
def test_stream_parity_on_captured_topic(spark, tmp_path, data_dir, job):
    from meterflow.operators import filters
    from meterflow.plans import readings as batch_jobs
    from meterflow.sources.tables import replay_table

    folder = os.path.join(data_dir, "odd")
    decoded = jobs.decoded(replay_table(spark, folder, "kafka_readings").select("value"))
    out = str(tmp_path / "out")
    ckpt = str(tmp_path / "ckpt")
    if job == "threshold_flat_tags":
        jobs.run_available(sinks.to_table(filters.above(decoded, 50), out, ckpt, "append"))
        streamed = sinks.read_appended(spark, out)
    elif job == "tumbling_avg_by_name":
        means = jobs.window_means(decoded).withColumnRenamed("window_start", "start").withColumnRenamed("window_end", "end")
        jobs.run_available(sinks.to_table(means, out, ckpt, "update"))
        streamed = sinks.read_updated(spark, out, ["name", "start"])
    else:
        jobs.run_available(sinks.to_table(jobs.sliding_name_counts(decoded), out, ckpt, "update"))
        streamed = sinks.read_updated(spark, out, ["name", "start"])
    batch = getattr(batch_jobs, job)(spark, folder)
    assert sorted(map(str, streamed.select(*batch.columns).collect())) == sorted(map(str, batch.collect()))


def test_per_batch_sql_with_declared_schema(spark, tmp_path):
    from meterflow.functions.readings import READING_SCHEMA

    src = str(tmp_path / "src")
    write_batches(src, [['{"name":"a","score":51,"time":1}', '{"name":"a","score":55.5}', "close"]])
    got = {}
    handler = per_batch_sql(
        "select name, score from readings", lambda r, b: got.update({b: sorted(map(tuple, r.collect()), key=str)}), schema=READING_SCHEMA
    )
    jobs.run_available(stream(spark, src).writeStream.foreachBatch(handler).option("checkpointLocation", str(tmp_path / "c")))
    assert got == {0: sorted([("a", 51), ("a", None), (None, None)], key=str)}


def test_scripted_complete_mode_drops_nothing(spark, tmp_path):
    src = str(tmp_path / "src")
    write_batches(src, SCRIPT)
    out = str(tmp_path / "out")
    means = jobs.window_means(jobs.decoded(stream(spark, src)))
    jobs.run_available(sinks.to_table(means, out, str(tmp_path / "ckpt"), "complete"))
    final = {(r.name, rel(r.window_start)): r.score_avg for r in sinks.read_complete(spark, out).collect()}
    assert final == {("a", 0): 20.0, ("b", 0): 54.75, ("a", 10): 60.0}


def test_sql_over_a_streaming_aggregate(spark, tmp_path, data_dir):
    from meterflow.operators.sql import sql_over
    from meterflow.plans import readings as batch_jobs
    from meterflow.sources.tables import replay_table

    folder = os.path.join(data_dir, "sf0.001")
    means = jobs.window_means(jobs.decoded(replay_table(spark, folder, "kafka_readings").select("value")))
    alerts = sql_over(means, "thing", "select name as key, window_start, score_avg from thing where score_avg >= 30")
    out = str(tmp_path / "out")
    jobs.run_available(sinks.to_table(alerts, out, str(tmp_path / "ckpt"), "update"))
    streamed = sorted(map(tuple, sinks.read_updated(spark, out, ["key", "window_start"]).collect()), key=str)
    batch = batch_jobs.kafka_avg_alerts(spark, folder).select("key", "window_start", "score_avg")
    assert streamed == sorted(map(tuple, batch.collect()), key=str)


def test_count_and_export_share_one_read(spark, tmp_path):
    src = str(tmp_path / "src")
    write_batches(src, SCRIPT)
    counts, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    url = "file://" + str(tmp_path / "endpoint")
    jobs.run_available(jobs.count_and_export_writer(jobs.decoded(stream(spark, src)), counts, url, ckpt))
    totals = {r.batch: r.total for r in spark.read.option("basePath", counts).parquet(counts + "/batch=*").collect()}
    assert totals == {0: 2, 1: 4, 2: 5, 3: 6, 4: 8}
    assert jobs.read_running_count(spark, counts).first().total == 8
    delivered = spark.read.json(str(tmp_path / "endpoint"))
    assert sorted(r.value for r in delivered.collect()) == [10, 30, 40, 50, 60, 90, 99]


def test_late_rows_side_output_matches_the_window_query(spark, tmp_path):
    src = str(tmp_path / "src")
    write_batches(src, SCRIPT)
    late = str(tmp_path / "late")
    jobs.run_available(jobs.late_rows_writer(jobs.decoded(stream(spark, src)), late, str(tmp_path / "ckpt")))
    refused = sorted((r.batch_id, r.name, rel(r.time), r.score) for r in sinks.read_appended(spark, late).collect())
    assert refused == [(4, "b", 6, 99)]
    # the window query over the same micro-batches drops exactly these rows
    _, q = collect_batches(spark, jobs.window_alerts(jobs.decoded(stream(spark, src))), "update", tmp_path, "win")
    dropped = sum(p["stateOperators"][0]["numRowsDroppedByWatermark"] for p in q.recentProgress if p["stateOperators"])
    assert dropped == len(refused)


@pytest.mark.parametrize("seed", [11, 5, 23])
def test_late_rows_side_output_on_random_batches(spark, tmp_path, seed):
    import random

    rng = random.Random(seed)
    batches, clock = [], 0
    for _ in range(8):
        clock += rng.randint(3, 12)
        rows = []
        for _ in range(rng.randint(1, 6)):
            lag = rng.choice([0, 0, 1, 2, 8, 15, 30])  # some rows arrive well behind the clock
            rows.append(reading(rng.choice("ab"), max(clock - lag, 0), rng.randint(0, 99)))
        batches.append(rows)
    src = str(tmp_path / "src")
    write_batches(src, batches)
    late = str(tmp_path / "late")
    jobs.run_available(jobs.late_rows_writer(jobs.decoded(stream(spark, src)), late, str(tmp_path / "ckpt")))
    try:
        refused = sinks.read_appended(spark, late).count()
    except Exception:  # no batch had an earlier watermark to judge by
        refused = 0
    _, q = collect_batches(spark, jobs.window_alerts(jobs.decoded(stream(spark, src)), min_avg=-1), "update", tmp_path, "win")
    dropped = sum(p["stateOperators"][0]["numRowsDroppedByWatermark"] for p in q.recentProgress if p["stateOperators"])
    assert refused == dropped
    assert dropped > 0


def test_loader_keeps_every_record_of_a_shuffled_capture(spark, data_dir, tmp_path):
    from pyspark.sql import functions as F

    from meterflow.sources.tables import replay_table

    records = spark.read.parquet(f"{data_dir}/sf0.001/kafka_readings.parquet")
    records.orderBy(F.xxhash64("offset", "partition")).repartition(5).write.parquet(str(tmp_path / "in/kafka_readings.parquet"))
    stream = replay_table(spark, str(tmp_path / "in"), "kafka_readings", max_files_per_trigger=2)
    readings, refused = str(tmp_path / "readings"), str(tmp_path / "refused")
    jobs.run_available(jobs.loader_writer(stream, readings, refused, str(tmp_path / "ckpt")))
    keys = [jobs.read_loaded(spark, p).select("partition", "offset") for p in (readings, refused)]
    assert keys[0].intersect(keys[1]).count() == 0
    assert keys[0].count() + keys[1].count() == records.select("partition", "offset").distinct().count()


def test_thresholds_per_batch_with_mixed_scores(spark, tmp_path):
    """A made-up stream whose batches send scores as numbers, as text or not at all."""
    src, got = str(tmp_path / "src"), {}
    batches = [
        ['{"name":"a","score":51,"time":1000,"tags":{"host":"h"}}', '{"name":"b","score":50,"time":2}', "close"],
        ['{"name":"a","score":"77","time":1000}', '{"name":"b","score":60.5,"time":2}', '{"name":"c","score":"x"}'],
        ['{"name":"a"}'],
    ]
    write_batches(src, batches)
    handler = per_batch(lambda table: filters.above(as_readings(table)), lambda r, b: got.update({b: sorted(map(tuple, r.collect()))}), on_error="fail")
    jobs.run_available(stream(spark, src).writeStream.foreachBatch(handler).option("checkpointLocation", str(tmp_path / "c")))
    assert got == {0: [("a", 51.0, 1000, "h", None)], 1: [("a", 77.0, 1000, None, None), ("b", 60.5, 2, None, None)], 2: []}
