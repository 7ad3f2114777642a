"""Every job in meterflow.plans runs on the odd tables (nulls, repeated rows and keys)."""

import inspect
import os

import pytest

from meterflow.plans import alert_topic, mqtt, readings, sockets, streams, tokens

MODULES = [readings, mqtt, sockets, tokens, alert_topic, streams]


def jobs():
    found = []
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ != m.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found.append((f"{m.__name__.rsplit('.', 1)[1]}.{name}", fn))
    return found


@pytest.mark.parametrize("name,fn", jobs(), ids=[n for n, _ in jobs()])
def test_job_runs_on_odd_tables(spark, data_dir, name, fn):
    df = fn(spark, os.path.join(data_dir, "odd"))
    assert df.count() >= 0
    assert len(df.columns) == len(set(df.columns))
