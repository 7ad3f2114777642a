import os

import pytest

from meterflow.sources.kafka import alert_texts, kafka_stream, record_payloads
from meterflow.sources.mqtt import client_id_with_suffix, mqtt_stream
from meterflow.sources.socket import socket_stream
from meterflow.sources.tables import read_table, replay_table
from meterflow.streaming import jobs, sinks


def test_client_id_suffix():
    ids = {client_id_with_suffix("app") for _ in range(50)}
    assert all(i.startswith("app") and 0 <= int(i[3:]) <= 9999 for i in ids)


def test_required_options(spark):
    with pytest.raises(ValueError):
        kafka_stream(spark, "")
    with pytest.raises(ValueError):
        socket_stream(spark, "", 0)


def test_mqtt_stream_with_fake_client(spark, tmp_path):
    import fake_mqtt
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(fake_mqtt)
    df = mqtt_stream(spark, "tcp://broker:1883", "location", "probe", client_factory=fake_mqtt.client, slice_seconds=0.1)
    assert df.columns == ["value", "timestamp"]
    out = str(tmp_path / "out")
    jobs.run_available(sinks.to_table(df, out, str(tmp_path / "ckpt")))
    values = sorted(r.value for r in sinks.read_appended(spark, out).collect())
    assert values == sorted(fake_mqtt.MESSAGES)


def test_topic_tables_as_batch_and_stream(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    batch = read_table(spark, folder, "kafka_readings")
    assert record_payloads(batch).columns == ["partition", "offset", "value"]
    assert alert_texts(read_table(spark, folder, "alert_records")).columns == ["key", "value", "partition"]
    assert replay_table(spark, folder, "kafka_readings").isStreaming


def test_small_captures_are_spread_over_all_cores(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    cores = spark.sparkContext.defaultParallelism
    assert read_table(spark, folder, "kafka_readings").rdd.getNumPartitions() == cores
    assert read_table(spark, folder, "kafka_readings", spread=False).rdd.getNumPartitions() == 1


def test_kafka_edges_stop_at_the_missing_connector(spark, tmp_path):
    """Without the Kafka connector on the classpath the writers build but cannot start."""
    from pyspark.errors import AnalysisException

    from meterflow.streaming.sinks import publish, to_kafka

    df = spark.createDataFrame([("k", "v")], "key string, value string")
    with pytest.raises(AnalysisException, match="(?i)kafka"):
        publish(df, "broker:9092", "iot-warn")
    stream = spark.readStream.format("rate").load().selectExpr("cast(value as string) as key", "cast(value as string) as value")
    writer = to_kafka(stream, "broker:9092", str(tmp_path / "ckpt"))
    with pytest.raises(Exception, match="(?i)kafka"):
        writer.start().stop()
    with pytest.raises(ValueError):
        to_kafka(stream, "", str(tmp_path / "ckpt"))


def test_replay_of_a_directory_data_set(spark, data_dir, tmp_path):
    from meterflow.streaming import jobs, sinks

    folder = str(tmp_path / "capture")
    src = read_table(spark, os.path.join(data_dir, "odd"), "kafka_readings", spread=False)
    src.repartition(3).write.parquet(os.path.join(folder, "kafka_readings.parquet"))
    stream = replay_table(spark, folder, "kafka_readings", max_files_per_trigger=1)
    out = str(tmp_path / "out")
    q = jobs.run_available(sinks.to_table(stream.select("partition", "offset"), out, str(tmp_path / "ckpt")))
    assert sinks.read_appended(spark, out).count() == src.count()
    assert len([p for p in q.recentProgress if p["numInputRows"] > 0]) == 3


def queue_client(folder):
    """A stand-in broker: messages are made-up files, and an acknowledged one is gone."""

    def client(client_id, broker_url, topic, on_message):
        share = int(client_id.rsplit("-", 1)[1])
        assert topic == f"$share/{client_id.rsplit('-', 1)[0]}/location"
        waiting = [f for f in sorted(os.listdir(folder)) if int(f) % 2 == share]
        for name in waiting:
            on_message(f"message {name}")

        class Handle:
            def acknowledge(self, n):
                for name in waiting[:n]:
                    os.remove(os.path.join(folder, name))

            def stop(self):
                pass

        return Handle()

    return client


def test_mqtt_messages_survive_restarts(spark, tmp_path):
    broker = tmp_path / "broker"
    broker.mkdir()
    archive, sent = str(tmp_path / "archive"), []
    for run in range(3):
        # Messages that arrive while the query is stopped wait at the broker.
        for i in range(run * 10, run * 10 + 10):
            (broker / str(i)).touch()
            sent.append(f"message {i}")
        messages = mqtt_stream(
            spark, "tcp://broker:1883", "location", client_factory=queue_client(str(broker)), log_path=str(tmp_path / "log"), shares=2, slice_seconds=0.1
        )
        jobs.run_available(jobs.archive_writer(messages, archive, str(tmp_path / "ckpt")))
        assert sorted(r["value"] for r in jobs.read_archive(spark, archive).collect()) == sorted(sent)


def test_a_slice_that_runs_again_reads_the_log(spark, tmp_path):
    from meterflow.sources.mqtt import MqttStreamReader

    options = {"brokerUrl": "tcp://b", "topic": "location", "logPath": str(tmp_path / "log"), "sliceSeconds": "0"}

    class Once:
        calls = 0

    def client(client_id, broker_url, topic, on_message):
        Once.calls += 1
        on_message("only once")
        return type("Handle", (), {"stop": lambda self: None})()

    reader = MqttStreamReader(options, client)
    end = reader.latestOffset()
    first, again = ([b.to_pylist() for p in reader.partitions({"slice": 0}, end) for b in reader.read(p)] for _ in range(2))
    assert first == again and first[0][0]["value"] == "only once" and Once.calls == 1
    assert MqttStreamReader(options, client).latestOffset() == {"slice": end["slice"] + 1}
