import time

import pytest

from meterflow.streaming import apps


@pytest.fixture()
def fake_client():
    import fake_mqtt
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(fake_mqtt)
    return fake_mqtt


def test_monitor_needs_an_endpoint_before_anything_starts(spark):
    with pytest.raises(ValueError):
        apps.monitor_app(spark, "broker:9092", "", "/tmp/unused")


def test_checkpoint_root_is_required(spark):
    with pytest.raises(ValueError):
        apps._ckpt("", "x")


@pytest.mark.parametrize("app", [apps.mqtt_threshold_app, apps.mqtt_count_app, apps.mqtt_token_app])
def test_mqtt_apps_run_on_an_injected_client(spark, fake_client, app):
    q = app(spark, "tcp://broker:1883", "location", "probe", client_factory=fake_client.client)
    try:
        # A live topic never runs out of slices, so wait for one that brought messages.
        deadline = time.monotonic() + 60
        while q.isActive and not any(p["numInputRows"] for p in q.recentProgress) and time.monotonic() < deadline:
            time.sleep(0.2)
        assert q.exception() is None
        assert any(p["numInputRows"] for p in q.recentProgress)
    finally:
        q.stop()


@pytest.mark.parametrize(
    "argv",
    [
        ["monitor", "--servers", "b:9092", "--rest-url", "http://h/api", "--checkpoint-root", "/c", "--alert-form", "json"],
        ["mqtt-alerts", "--broker", "tcp://m:1883", "--topic", "t", "--servers", "b:9092", "--checkpoint-root", "/c"],
        ["mqtt-threshold", "--broker", "tcp://m:1883", "--topic", "t"],
        ["socket-count", "--host", "h", "--port", "9999"],
        ["socket-bridge", "--host", "h", "--port", "9999", "--servers", "b:9092", "--checkpoint-root", "/c"],
        ["loader", "--servers", "b", "--readings-path", "/r", "--quarantine-path", "/q", "--checkpoint-root", "/c"],
        ["alert-table", "--servers", "b", "--table-path", "/t", "--checkpoint-root", "/c"],
    ],
)
def test_command_line_parses(argv):
    from meterflow.__main__ import _parser

    args = _parser().parse_args(argv)
    assert args.app == argv[0]


def test_command_line_requires_options():
    from meterflow.__main__ import _parser

    with pytest.raises(SystemExit):
        _parser().parse_args(["monitor", "--servers", "b:9092"])
