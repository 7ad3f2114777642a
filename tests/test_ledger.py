"""Packets go out once, whatever stops in between."""

import json
import os
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterflow.functions.readings import decode_readings
from meterflow.operators.filters import to_points
from meterflow.streaming.ledger import ENTRY, Notes, accepted_runs, deliver_once, not_accepted, numbered_packets, read_ledger, send_packets
from meterflow.streaming.rest import DeliveryError


def accepting_endpoint(folder, broken):
    """Keeps each accepted body as a file in a new ``folder``; refuses packet ``broken`` while the file ``down`` lies beside it."""
    down = f"{folder}-down"
    os.mkdir(folder)
    open(down, "w").close()

    def send(url, body):
        packet = url.rsplit("/", 1)[1]
        if packet == broken and os.path.exists(down):
            return 503
        with open(f"{folder}/{packet}.{uuid.uuid4().hex}", "wb") as f:
            f.write(body)
        return 200

    return send


def bodies(folder):
    return [(name.split(".")[0], open(f"{folder}/{name}", encoding="utf-8").read()) for name in sorted(os.listdir(folder))]


@pytest.fixture
def points(spark):
    """Made-up readings: 35 records in two topic partitions, each delivered twice to the topic."""
    values = [(i % 2, i // 2, f'{{"name":"mü{i}","score":{i},"time":{1000 * i},"tags":{{"host":"h","rack":null}}}}') for i in range(35)]
    records = spark.createDataFrame(values * 2, "partition int, offset long, value string")
    return to_points(decode_readings(records, keep=["partition", "offset"]), keep=("partition", "offset"))


def test_packets_hold_the_points_of_their_offsets(points):
    packets = numbered_packets(points, 10).orderBy("partition", "packet_no").collect()
    assert [tuple(p)[:3] for p in packets] == [(0, 0, 9), (0, 1, 8), (1, 0, 9), (1, 1, 7)]
    assert [p["value"] for p in json.loads(packets[2].body)] == [3, 5, 7, 9, 11, 13, 15, 17, 19]
    assert json.loads(packets[1].body)[0] == {"metric": "mü20", "value": 20, "timestamp": 20, "tags": {"host": "h"}}


def test_a_stopped_run_is_finished_by_the_next_one(spark, points, tmp_path):
    ledger, endpoint = str(tmp_path / "ledger"), accepting_endpoint(str(tmp_path / "sent"), "1-1")
    url = "x://y/{partition}-{packet_no}"
    with pytest.raises(Exception, match="refused after 5 attempts"):
        deliver_once(points, url, ledger, size=10, transport=endpoint, wait_step_ms=1)
    refused = {(r.partition, r.packet_no): (r.requests, r.refused) for r in read_ledger(spark, ledger).collect()}
    assert refused[1, 1] == (5, 5)
    os.rename(tmp_path / "sent-down", tmp_path / "up")
    for _ in range(2):
        deliver_once(points, url, ledger, size=10, transport=endpoint, wait_step_ms=1)
    assert [name for name, _ in bodies(tmp_path / "sent")] == ["0-0", "0-1", "1-0", "1-1"]
    done = {(r.partition, r.packet_no): (r.points, r.requests, r.refused) for r in read_ledger(spark, ledger).collect()}
    assert done == {(0, 0): (9, 1, 0), (0, 1): (8, 1, 0), (1, 0): (9, 1, 0), (1, 1): (7, 6, 5)}


def test_a_task_that_runs_again_goes_on_behind_its_notes(tmp_path):
    packets = pd.DataFrame({"partition": [0, 0, 0], "packet_no": [0, 1, 2], "points": [1, 1, 1], "body": ["[0]", "[1]", "[2]"]})
    endpoint = accepting_endpoint(str(tmp_path / "sent"), "2")

    def run():
        return pd.concat(send_packets(iter([packets]), "x://y/{packet_no}", Notes(str(tmp_path / "notes")), endpoint, 2, 0))

    with pytest.raises(DeliveryError):
        run()
    os.rename(tmp_path / "sent-down", tmp_path / "up")
    sums = run().groupby("packet_no")[["requests", "refused"]].sum()
    assert bodies(tmp_path / "sent") == [("0", "[0]"), ("1", "[1]"), ("2", "[2]")]
    assert sums.to_numpy().tolist() == [[1, 0], [1, 0], [3, 2]]


def test_notes_of_a_batch_are_handed_on_together(tmp_path):
    packets = pd.DataFrame({"partition": [0.0, float("nan")], "packet_no": [0, 1], "points": [1, 2], "body": ["[0]", "[1,1]"]})
    notes, endpoint = Notes(str(tmp_path / "notes")), accepting_endpoint(str(tmp_path / "sent"), "")
    earlier, sent = send_packets(iter([packets]), "x://y/{packet_no}", notes, endpoint, 2, 0)
    assert earlier.empty
    assert sent[["packet_no", "points", "requests", "refused"]].to_numpy().tolist() == [[0, 1, 1, 0], [1, 2, 1, 0]]
    kept = notes.read().set_index("entry").loc[sent["entry"]]
    assert kept["packet_no"].tolist() == [0, 1] and kept["partition"].isna().tolist() == [False, True]


def test_payloads_of_accepted_packets_are_not_parsed(spark, points, tmp_path):
    ledger = str(tmp_path / "ledger")
    deliver_once(points.where("partition = 0 AND offset < 10"), "x://y/{partition}-{packet_no}", ledger, size=5, transport=accepting_endpoint(str(tmp_path / "sent"), ""))
    runs = accepted_runs(spark, ledger)
    assert [tuple(r) for r in runs.collect()] == [(0, 0, 0, 1)]
    due = not_accepted(points, runs, 5)
    assert sorted({(r.partition, r.offset // 5) for r in due.collect()}) == [(0, 2), (0, 3), (1, 0), (1, 1), (1, 2), (1, 3)]
    plan = due._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("from_json") < plan.index("Join LeftAnti")


def test_runs_of_accepted_packets_end_at_gaps_and_blocks(spark, tmp_path):
    rows = [(f"{n}", 0, n, 1, 1, 0) for n in (0, 1, 3, 254, 255, 256)] + [("refused", 0, 2, 1, 5, 5), ("other", 1, 2, 1, 1, 0)]
    spark.createDataFrame(rows, ENTRY).write.parquet(str(tmp_path / "table"))
    found = accepted_runs(spark, str(tmp_path)).orderBy("topic_partition", "first_no").collect()
    assert [tuple(r) for r in found] == [(0, 0, 0, 1), (0, 0, 3, 3), (0, 0, 254, 255), (0, 1, 256, 256), (1, 0, 2, 2)]


def test_records_without_a_partition_are_sent_each_time(spark, points, tmp_path):
    ledger, endpoint = str(tmp_path / "ledger"), accepting_endpoint(str(tmp_path / "sent"), "")
    lost = points.where("partition = 0 AND offset < 10").withColumn("partition", F.lit(None).cast("int"))
    for _ in range(2):
        deliver_once(lost, "x://y/{partition}-{packet_no}", ledger, transport=endpoint)
    assert [tuple(r) for r in read_ledger(spark, ledger).collect()] == [(None, 0, 9, 2, 0)]


def test_nothing_to_send(spark, points, tmp_path):
    deliver_once(points.where(F.lit(False)), "x://y", str(tmp_path / "ledger"), transport=accepting_endpoint(str(tmp_path / "sent"), ""))
    assert read_ledger(spark, str(tmp_path / "ledger")).isEmpty()
