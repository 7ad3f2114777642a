"""The loader's offset index, the host board and the quarantine replay, over several runs."""

import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from meterflow.operators import loading, offsets
from meterflow.plans import readings, streams
from meterflow.session import setting
from meterflow.sources.tables import read_table
from meterflow.streaming import jobs, sinks


@pytest.fixture(scope="module")
def parts(spark, data_dir, tmp_path_factory):
    """A capture in four parts, out of order, the last one repeating the first."""
    records = read_table(spark, os.path.join(data_dir, "odd"), "kafka_readings")
    folder = tmp_path_factory.mktemp("parts")
    for i, part in enumerate([2, 0, 1, 2]):
        records.where(F.pmod(F.crc32(F.concat("partition", F.lit(":"), "offset")), F.lit(3)) == part).coalesce(1).write.parquet(f"{folder}/{i}")
        for f in os.listdir(folder / str(i)):
            os.utime(folder / str(i) / f, (1_700_000_000 + i, 1_700_000_000 + i))
    return spark.readStream.schema(records.schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(str(folder)), records


def rows(df):
    return sorted(map(str, df.collect()))


def test_each_record_is_loaded_once_by_any_number_of_queries(spark, data_dir, parts, tmp_path):
    stream, records = parts
    table, refused = str(tmp_path / "readings"), str(tmp_path / "refused")
    for run in range(2):
        jobs.run_available(jobs.loader_writer(stream, table, refused, str(tmp_path / f"ckpt-{run}")))
    folder = os.path.join(data_dir, "odd")
    assert rows(jobs.read_loaded(spark, table)) == rows(readings.load_readings_table(spark, folder))
    index = jobs.read_load_index(spark, table)
    sums = index.agg(F.sum("loaded"), F.sum("refused"), F.sum(F.expr("last_offset - first_offset + 1"))).first()
    distinct = records.select("partition", "offset").distinct().count()
    assert sums[0] == jobs.read_loaded(spark, table).count() and sums[0] + sums[1] == sums[2] == distinct


def test_a_first_load_is_not_joined_with_an_index(spark, tmp_path, capsys):
    records = spark.range(9).selectExpr("0 AS partition", "id AS offset")
    index = sinks.read_batches(spark, str(tmp_path / "none"), offsets.INDEX)
    fresh = offsets.missing(records, index)
    assert fresh.count() == 9 and index.columns[-1] == "batch"
    fresh.explain()
    assert "Join" not in capsys.readouterr().out  # it would bring a million records of a block to one task


def test_classifying_is_compiled(spark, tmp_path, capsys):
    spark.createDataFrame([], "key binary, value binary, partition int, offset long, timestamp timestamp").write.parquet(str(tmp_path / "none"))
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        loading.classify(spark.read.parquet(str(tmp_path / "none"))).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # Java only interprets longer methods


def test_the_host_board_does_not_depend_on_order_or_repeats(spark, data_dir, parts, tmp_path):
    jobs.run_available(jobs.host_board_writer(parts[0], str(tmp_path / "board"), str(tmp_path / "ckpt")))
    board = jobs.read_host_board(spark, str(tmp_path / "board")).drop("broker_ts")
    want = streams.host_current_readings(spark, os.path.join(data_dir, "odd"))
    assert rows(board.select(want.columns)) == rows(want)
    assert len(os.listdir(tmp_path / "board" / "board")) == 2  # Older versions are gone.


@pytest.fixture
def kept(monkeypatch):
    """What a job keeps of each batch's classified records, as ``offsets.runs`` gets it."""
    seen, runs = [], offsets.runs
    monkeypatch.setattr(offsets, "runs", lambda records: seen.append((records.columns, [r.asDict() for r in records.collect()])) or runs(records))
    return seen


def test_the_host_board_keeps_no_payloads(parts, kept, tmp_path):
    jobs.run_available(jobs.host_board_writer(parts[0], str(tmp_path / "board"), str(tmp_path / "ckpt")))
    assert kept and all("text" not in columns for columns, _ in kept)


def test_the_newest_board_is_found_without_reading_it(spark, tmp_path):
    board = "host string, name string, time timestamp, broker_ts timestamp, partition int, offset long, score long, rack string, readings long"
    assert jobs.read_host_board(spark, str(tmp_path)).isEmpty()
    for batch, host in ((9, "old"), (10, "new")):
        version = spark.createDataFrame([(host, "m", None, None, 0, batch, 1, None, 1)], board)
        sinks.write_batch(version, batch, str(tmp_path / "board"))
    found = jobs.read_host_board(spark, str(tmp_path))
    assert "subquery" not in found._jdf.queryExecution().optimizedPlan().toString().lower()
    assert [r.host for r in found.collect()] == ["new"]


def test_the_loader_keeps_refused_payloads_only(parts, kept, tmp_path):
    jobs.run_available(jobs.loader_writer(parts[0], str(tmp_path / "readings"), str(tmp_path / "refused"), str(tmp_path / "ckpt")))
    records = [r for _, rows in kept for r in rows]
    assert any(r["reason"] and r["text"] for r in records)
    assert all(r["text"] is None for r in records if not r["reason"])


# Made-up refused payloads and the readings in them: (item, name, score, time in ms, host).
SLIPS = [
    ('{"Name":"a","SCORE":"55","time":1000.0,"Tags":{"HOST":"h","rack":5}}', [(1, "a", 55, 1000, "h")]),
    ('[{"name":"a","score":1,"time":2},7,{"name":"b","score":2e1,"time":"3"}]', [(1, "a", 1, 2, None), (3, "b", 20, 3, None)]),
    ('{"name":"a","NAME":"b","score":5.0,"time":1}', [(1, "a", 5, 1, None)]),
    ('{"name":null,"NAME":"b","score":5,"time":1}', []),
    ('{"name":"a","score":55.5,"time":1}', []),
    ('{"name":7,"score":5,"time":1}', []),
    ('{"name":" A ","score":5,"time":1,"tags":"none"}', [(1, " A ", 5, 1, None)]),
    ("[]", []), ("close", []), ("", []), (None, []), ('{"name":"a"', []), ('{"name":"a","score":true,"time":1}', []),
]


def test_slips_are_repaired_once(spark, tmp_path):
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    refused = [(0, i, at, value, "reason", 9) for i, (value, _) in enumerate(SLIPS)]
    quarantine, out = str(tmp_path / "refused"), str(tmp_path / "recovered")
    sinks.write_batch(spark.createDataFrame(refused, "partition int, offset long, broker_ts timestamp, value string, reason string, device_id int"), 0, quarantine)
    for _ in range(2):
        jobs.replay_quarantine(spark, quarantine, out)
        found = jobs.read_recovered(spark, out).withColumn("ms", F.unix_millis("time")).collect()
        got = sorted((r["offset"], r["item"], r["name"], r["score"], r["ms"], r["host"]) for r in found)
        assert got == [(i, *reading) for i, (_, usable) in enumerate(SLIPS) for reading in usable]


def test_recovered_readings_match_a_plain_version(spark, data_dir):
    def lenient(fields, name):
        alike = [name] if name in fields else sorted(k for k in fields if k.lower() == name)
        return fields[alike[0]] if alike else None

    def whole(value):
        try:
            return int(float(value)) if not isinstance(value, bool) and float(value) == int(float(value)) else None
        except (TypeError, ValueError):
            return None

    folder, want = os.path.join(data_dir, "odd"), []
    for r in readings.quarantine_bad_messages(spark, folder).collect():
        try:
            value = json.loads(r["value"] or "")
        except ValueError:
            continue
        for item, fields in enumerate(value if isinstance(value, list) else [value], 1):
            if isinstance(fields, dict):
                name, score, time = lenient(fields, "name"), whole(lenient(fields, "score")), whole(lenient(fields, "time"))
                if isinstance(name, str) and score is not None and time is not None:
                    want.append((r["partition"], r["offset"], item, name, score, time))
    found = streams.quarantine_replay(spark, folder).withColumn("ms", F.unix_millis("time"))
    assert want and sorted(tuple(r) for r in found.select("partition", "offset", "item", "name", "score", "ms").collect()) == sorted(want)
