"""meterflow: device telemetry jobs on Spark.

Readings arrive as JSON messages from Kafka, MQTT, TCP sockets or files.
The package decodes them into typed event-time rows and computes filters,
running counts, token counts, tumbling and sliding window aggregates,
threshold alerts and per-batch SQL, delivering results to HTTP endpoints,
Kafka, JSON files, tables or the console.

Every transform is a plain ``DataFrame -> DataFrame`` function of built-in
Spark expressions, so the same code runs on a batch table and on a
Structured Streaming source.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value into Spark tasks.

    Arrow-batched task code (packing HTTP bodies, prefix scans, sketches)
    refers to functions of this package; pickling them by value means
    executors do not need the package installed.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:  # pragma: no cover - pyspark is a hard dependency
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
