"""Jobs without reference SQL, checked against plain-Python versions on the captured tables."""

import collections
import json
import math
import os

import pandas as pd
import pytest

from meterflow.plans import mqtt, readings, sockets, streams, tokens


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def bucket(ts, seconds):
    us = int(ts.value // 1000)
    return us // (seconds * 1_000_000) * seconds


def objects_of(text):
    """JSON objects of a payload (itself, or an array's object elements); None if not JSON."""
    try:
        v = json.loads(text, parse_constant=lambda c: float("nan"))
    except (ValueError, TypeError):
        return None
    if isinstance(v, dict):
        return [v]
    if isinstance(v, list):
        return [e for e in v if isinstance(e, dict)]
    return "scalar"


def is_number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def as_text(x):
    if x is None or isinstance(x, str):
        return x
    return json.dumps(x, separators=(",", ":"))


def test_batch_threshold(spark, folder):
    m = table(folder, "mqtt_readings")
    expected, open_batches = collections.Counter(), set()
    for ts, value in zip(m["timestamp"], m["value"]):
        b = bucket(ts, 10)
        objs = objects_of(value)
        if not isinstance(objs, list):
            continue
        for o in objs:
            s = o.get("score")
            if isinstance(s, str):
                open_batches.add(b)
            if is_number(s) and s > 50:
                tags = o.get("tags") if isinstance(o.get("tags"), dict) else {}
                t = o.get("time")
                expected[(b, as_text(o.get("name")), float(s), t if isinstance(t, int) and not isinstance(t, bool) else None,
                          as_text(tags.get("host")), as_text(tags.get("rack")))] += 1
    got = collections.Counter(
        (int(r.batch_start.timestamp()), r.metric, r._value, r._timestamp, r.host, r.rack)
        for r in mqtt.mqtt_batch_threshold(spark, folder).collect()
    )
    keep = lambda c: collections.Counter({k: v for k, v in c.items() if k[0] not in open_batches})
    assert keep(got) == keep(expected)


def test_batch_name_counts(spark, folder):
    s = table(folder, "socket_lines")
    counts, named = collections.Counter(), set()
    for ts, value in zip(s["timestamp"], s["value"]):
        text = value.strip()
        if not text:
            continue
        b = bucket(ts, 5)
        objs = objects_of(text)
        if isinstance(objs, list):
            for o in objs:
                if "name" in o:
                    named.add(b)
                counts[(b, as_text(o.get("name")))] += 1
        else:
            counts[(b, None)] += 1
    expected = {k: v for k, v in counts.items() if k[0] in named}
    got = {(int(r.batch_start.timestamp()), r.name): r.total for r in sockets.socket_batch_name_counts(spark, folder).collect()}
    assert got == expected


def test_schema_drift(spark, folder):
    m = table(folder, "mqtt_readings")
    acc = {}
    for ts, value in zip(m["timestamp"], m["value"]):
        b = bucket(ts, 10)
        a = acc.setdefault(b, {"messages": 0, "objects": 0, "fields": set(), "non_json": 0, "dec": 0})
        a["messages"] += 1
        objs = objects_of(value)
        if not isinstance(objs, list):
            a["non_json"] += 1
            continue
        for o in objs:
            a["objects"] += 1
            a["fields"].update(o.keys())
            if isinstance(o.get("score"), float):
                a["dec"] += 1
    got = {int(r.batch_start.timestamp()): r for r in mqtt.schema_drift_batches(spark, folder).collect()}
    assert set(got) == set(acc)
    for b, a in acc.items():
        r = got[b]
        assert (r.messages, r.objects, r.fields, r.non_json, r.decimal_scores) == (
            a["messages"], a["objects"], sorted(a["fields"]), a["non_json"], a["dec"]
        ), b


def test_bridge_records_decode_back(spark, folder):
    from meterflow.functions.readings import decode_readings, device_id

    out = sockets.socket_to_kafka_bridge(spark, folder)
    lines = sockets.socket_readings(spark, folder)
    nonempty = lines.where("name is not null or score is not null or tags is not null or time is not null")
    assert out.count() == nonempty.count()
    assert out.where("topic <> 'things' or octet_length(key) <> 4").count() == 0
    assert out.where(device_id("key") < 0).count() == 0
    back = decode_readings(out.selectExpr("cast(value as string) as value"))
    assert sorted(map(str, back.collect())) == sorted(map(str, nonempty.collect()))


def test_encode_json_law(spark, folder):
    from meterflow.functions.readings import decode_readings

    enc = readings.encode_json(spark, folder)
    dec = readings.decode_readings(spark, folder)
    again = decode_readings(enc.withColumnRenamed("json", "value"), keep=["partition", "offset"])
    assert sorted(map(str, again.collect())) == sorted(map(str, dec.collect()))


def test_packet_laws(spark, folder):
    points = readings.range_points(spark, folder)
    limit = 4096
    pk = streams.rest_sink_packets(spark, folder, limit).collect()
    assert sum(p.rows for p in pk) == points.count()
    assert all(p.rows >= 1 and (p.rows == 1 or p.bytes <= limit) for p in pk)
    docs = sorted(json.dumps(d, sort_keys=True) for p in pk for d in json.loads(p.body))
    want = sorted(json.dumps({k: v for k, v in r.asDict(recursive=True).items() if v is not None and k != "tags"} | (
        {"tags": {k: v for k, v in r.tags.asDict().items() if v is not None}} if r.tags is not None else {}
    ), sort_keys=True) for r in points.collect())
    assert docs == want


def test_token_counts_approx_guarantees(spark, folder):
    exact = {r.word: r.total for r in tokens.mqtt_token_counts(spark, folder).collect()}
    n = sum(exact.values())
    got = {r.word: r.est_total for r in tokens.token_counts_approx(spark, folder).collect()}
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in got
    for w, est in got.items():
        assert exact[w] >= 0.0005 * n and abs(est - exact[w]) <= 0.0005 * n


def test_distinct_hosts_and_quantiles(spark, folder):
    from pyspark.sql import functions as F

    r = readings.decode_readings(spark, folder)
    exact = {
        x.start: x.hosts
        for x in r.where("time is not null")
        .groupBy(F.window("time", "1 minute").start.alias("start"))
        .agg(F.count_distinct("tags.host").alias("hosts"))
        .collect()
    }
    got = {x.start: x.hosts for x in readings.distinct_hosts_per_window_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v and (got[k] == 0) == (v == 0)

    scores = collections.defaultdict(list)
    for x in r.where("time is not null and score is not null").select("name", F.window("time", "1 minute").start.alias("s"), "score").collect():
        scores[(x.name, x.s)].append(x.score)
    q = {(x.name, x.start): x for x in readings.score_quantiles_approx(spark, folder).collect()}
    assert set(q) == set(scores)
    for key, vals in scores.items():
        vals.sort()
        n = len(vals)
        row = q[key]
        assert row.n == n
        for quant, v in ((0.5, row.p50), (0.95, row.p95)):
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo <= math.ceil((quant + 0.01) * n) and hi >= math.floor((quant - 0.01) * n), (key, quant)
