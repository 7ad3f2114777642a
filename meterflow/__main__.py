"""Command line: ``python -m meterflow <app> [options]`` runs one streaming application.

Examples::

    python -m meterflow monitor --servers broker:9092 --rest-url http://tsdb:4242/api/put \
        --checkpoint-root s3a://bucket/checkpoints
    python -m meterflow mqtt-threshold --broker tcp://broker:1883 --topic location
    python -m meterflow socket-count --host localhost --port 9999

The Spark master and resources come from ``spark-submit``; nothing here sets them.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from meterflow.streaming import apps


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="meterflow", description="Device telemetry streaming applications")
    sub = p.add_subparsers(dest="app", required=True)

    m = sub.add_parser("monitor", help="count, export points over HTTP, publish window alerts")
    m.add_argument("--servers", required=True)
    m.add_argument("--rest-url", required=True)
    m.add_argument("--checkpoint-root", required=True)
    m.add_argument("--starting-offsets", default="latest")
    m.add_argument("--alert-form", choices=("text", "json"), default="text")
    m.add_argument("--late-rows-path", default=None, help="also write the rows the alert watermark refuses")

    kc = sub.add_parser("kafka-count", help="print the running record count of the readings topic")
    kc.add_argument("--servers", required=True)
    kc.add_argument("--starting-offsets", default="latest")

    a = sub.add_parser("mqtt-alerts", help="window alerts of MQTT readings to the Kafka alert topic")
    a.add_argument("--broker", required=True)
    a.add_argument("--topic", required=True)
    a.add_argument("--servers", required=True)
    a.add_argument("--checkpoint-root", required=True)
    a.add_argument("--client-id", default="meterflow")

    for name, help_ in (
        ("mqtt-threshold", "per-batch threshold SQL every 10 s"),
        ("mqtt-count", "running message count"),
        ("mqtt-tokens", "running token counts"),
    ):
        q = sub.add_parser(name, help=help_)
        q.add_argument("--broker", required=True)
        q.add_argument("--topic", required=True)
        q.add_argument("--client-id", default="meterflow")

    for name, help_ in (("socket-count", "per-batch name counts every 5 s"), ("socket-names", "running name counts")):
        q = sub.add_parser(name, help=help_)
        q.add_argument("--host", required=True)
        q.add_argument("--port", type=int, required=True)

    b = sub.add_parser("socket-bridge", help="publish socket readings to the readings topic")
    b.add_argument("--host", required=True)
    b.add_argument("--port", type=int, required=True)
    b.add_argument("--servers", required=True)
    b.add_argument("--checkpoint-root", required=True)

    mb = sub.add_parser("mqtt-bridge", help="publish MQTT readings to the readings topic")
    mb.add_argument("--broker", required=True)
    mb.add_argument("--topic", required=True)
    mb.add_argument("--servers", required=True)
    mb.add_argument("--checkpoint-root", required=True)
    mb.add_argument("--client-id", default="meterflow")

    pf = sub.add_parser("points-files", help="append the readings topic's data points to JSON files")
    pf.add_argument("--servers", required=True)
    pf.add_argument("--path", required=True)
    pf.add_argument("--checkpoint-root", required=True)

    ld = sub.add_parser("loader", help="load the readings topic into the readings table and quarantine")
    ld.add_argument("--servers", required=True)
    ld.add_argument("--readings-path", required=True)
    ld.add_argument("--quarantine-path", required=True)
    ld.add_argument("--checkpoint-root", required=True)

    at = sub.add_parser("alert-table", help="upsert the alert topic into a latest-alert table")
    at.add_argument("--servers", required=True)
    at.add_argument("--table-path", required=True)
    at.add_argument("--checkpoint-root", required=True)

    t = sub.add_parser("alert-tail", help="print alert records")
    t.add_argument("--servers", required=True)

    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"meterflow-{args.app}").getOrCreate()
    if args.app == "monitor":
        apps.monitor_app(
            spark,
            args.servers,
            args.rest_url,
            args.checkpoint_root,
            starting_offsets=args.starting_offsets,
            alert_form=args.alert_form,
            late_rows_path=args.late_rows_path,
        )
    elif args.app == "kafka-count":
        apps.kafka_count_app(spark, args.servers, starting_offsets=args.starting_offsets)
    elif args.app == "mqtt-alerts":
        apps.mqtt_alerts_app(spark, args.broker, args.topic, args.servers, args.checkpoint_root, args.client_id)
    elif args.app == "mqtt-threshold":
        apps.mqtt_threshold_app(spark, args.broker, args.topic, args.client_id)
    elif args.app == "mqtt-count":
        apps.mqtt_count_app(spark, args.broker, args.topic, args.client_id)
    elif args.app == "mqtt-tokens":
        apps.mqtt_token_app(spark, args.broker, args.topic, args.client_id)
    elif args.app == "socket-count":
        apps.socket_count_app(spark, args.host, args.port)
    elif args.app == "socket-names":
        apps.socket_name_count_app(spark, args.host, args.port)
    elif args.app == "socket-bridge":
        apps.socket_bridge_app(spark, args.host, args.port, args.servers, args.checkpoint_root)
    elif args.app == "mqtt-bridge":
        apps.mqtt_bridge_app(spark, args.broker, args.topic, args.servers, args.checkpoint_root, args.client_id)
    elif args.app == "points-files":
        apps.points_files_app(spark, args.servers, args.path, args.checkpoint_root)
    elif args.app == "loader":
        apps.loader_app(spark, args.servers, args.readings_path, args.quarantine_path, args.checkpoint_root)
    elif args.app == "alert-table":
        apps.alert_table_app(spark, args.servers, args.table_path, args.checkpoint_root)
    elif args.app == "alert-tail":
        apps.alert_tail_app(spark, args.servers)
    apps.await_any(spark)


if __name__ == "__main__":
    main()
