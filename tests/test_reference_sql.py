"""Each job with reference SQL returns exactly the rows DuckDB computes."""

import datetime as dt
import math
import os

import duckdb
import pytest

from meterflow.plans import alert_topic, monitoring, mqtt, readings, restarts, sockets, streams, tokens
from meterflow.plans.reference_sql import jobs_with_reference, reference_sql

TOPICS = ["kafka_readings", "mqtt_readings", "socket_lines", "token_messages", "alert_records"]
MODULES = [monitoring, restarts, streams, readings, mqtt, sockets, tokens, alert_topic]


def implementations():
    """(name, function) for every module's job with reference SQL: batch and stream forms alike."""
    found = []
    for name in jobs_with_reference():
        fns = [
            (f"{m.__name__.rsplit('.', 1)[1]}.{name}", getattr(m, name))
            for m in MODULES
            if getattr(getattr(m, name, None), "__module__", None) == m.__name__
        ]
        assert fns, name
        found += [(name, label, fn) for label, fn in fns]
    return found


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows(records):
    out = [tuple(norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    # A zone other than UTC, so the SQL must not depend on the session time zone.
    con.execute("SET TimeZone='America/New_York'")
    for t in TOPICS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name,label,fn", implementations(), ids=[label for _, label, _ in implementations()])
def test_job_matches_reference(spark, folder, duck, name, label, fn):
    got = rows(fn(spark, folder).collect())
    want = rows(duck.sql(reference_sql(name)).fetchall())
    assert len(got) == len(want)
    assert got == want
