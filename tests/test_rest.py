import json
import os

import pytest
from pyspark.sql import functions as F

from meterflow.functions.readings import decode_readings
from meterflow.operators.filters import to_points
from meterflow.streaming.rest import DeliveryError, deliver, pack, packet_tables, packets, post_rows, rest_sink


class Script:
    """A transport answering with a fixed list of statuses."""

    def __init__(self, statuses):
        self.statuses = list(statuses)
        self.calls = 0

    def __call__(self, url, body):
        self.calls += 1
        return self.statuses.pop(0) if self.statuses else 200


def test_retry_then_success():
    waits = []
    send = Script([500, 500, 200])
    assert deliver(send, "http://x", b"[]", sleep=waits.append) == 3
    assert send.calls == 3 and waits == [0.1, 0.2]


@pytest.mark.parametrize("status", [500, 204])
def test_five_attempts_then_failure(status):
    waits = []
    send = Script([status] * 10)
    with pytest.raises(DeliveryError):
        deliver(send, "http://x", b"[]", sleep=waits.append)
    assert send.calls == 5 and waits == [0.1, 0.2, 0.3, 0.4]


def test_connection_errors_count_as_attempts():
    def broken(url, body):
        raise ConnectionError("refused")

    with pytest.raises(DeliveryError):
        deliver(broken, "http://x", b"[]", sleep=lambda s: None)


def test_packing_limits():
    docs = ['{"m":"ü"}', '{"m":"' + "x" * 50 + '"}', '{"m":1}', '{"m":2}', '{"m":"é€"}']
    out = list(pack(iter(docs), limit=24))
    assert sum(n for n, _ in out) == len(docs)
    rows = [d for _, body in out for d in json.loads(body.decode("utf-8"))]
    assert rows == [json.loads(d) for d in docs]
    for n, body in out:
        assert n >= 1
        assert n == 1 or len(body) <= 24
    assert list(pack(iter([]), 10)) == []


def _points(spark, n):
    # made-up readings turned into points
    vals = [(f'{{"name":"m{i}","score":{10 + i},"time":{1000 * i},"tags":{{"host":"h","rack":"r"}}}}',) for i in range(n)]
    return to_points(decode_readings(spark.createDataFrame(vals, "value string")))


def test_packets_job(spark):
    pts = _points(spark, 40).repartition(3)
    out = packets(pts, limit=300).collect()
    assert sum(p.rows for p in out) == 40
    assert all(p.rows == 1 or p.bytes <= 300 for p in out)
    assert all(len(p.body.encode("utf-8")) == p.bytes for p in out)
    assert len({p.packet_no for p in out}) == len(out)


def test_large_packets_are_handed_on_one_at_a_time():
    read = []
    docs = (read.append(i) or f'"{i:0>99998}"' for i in range(300))
    tables = packet_tables(docs, limit=2_000_100, first_no=7)
    first = next(tables)
    assert list(first["packet_no"]) == [7] and list(first["rows"]) == [20] and len(read) == 21
    rest = list(tables)
    assert [len(t) for t in rest] == [1] * 14 and sum(t["rows"].sum() for t in [first, *rest]) == 300
    assert [len(t) for t in packet_tables(["1"] * 50, limit=5)] == [25]  # small ones share a table


def test_sink_posts_batches_and_skips_empty(spark, tmp_path):
    folder = str(tmp_path / "endpoint")
    sink = rest_sink("file://" + folder)
    sink(_points(spark, 3).coalesce(1), 0)
    files = os.listdir(folder)
    assert len(files) == 1
    lines = open(os.path.join(folder, files[0]), encoding="utf-8").read().splitlines()
    assert len(lines) == 1
    body = json.loads(lines[0])
    assert [b["tags"] for b in body] == [{"host": "h", "rack": "r"}] * 3
    sink(_points(spark, 3).where(F.lit(False)), 1)
    assert [len(open(os.path.join(folder, f)).read().splitlines()) for f in os.listdir(folder)] == [1]


def test_missing_url_fails_early():
    with pytest.raises(ValueError):
        rest_sink("")


def test_post_rows_reports_status(spark, tmp_path):
    folder = "file://" + str(tmp_path / "rows")
    out = post_rows(_points(spark, 5).coalesce(1), folder).collect()
    assert [r.status for r in out] == ["200"] * 5
    posted = [line for f in os.listdir(str(tmp_path / "rows")) for line in open(str(tmp_path / "rows" / f)).read().splitlines()]
    assert sorted(posted) == sorted(r.body for r in out)
