"""Each micro-batch as a table of its own.

Each non-empty micro-batch of JSON payloads gets a schema inferred from that
batch alone and is handed to the caller's transform, or registered as a view
and queried with the caller's SQL.  As with ``read.json``, an array payload
gives a row per object and a line that is not JSON gives a row of nulls with
its text in ``_corrupt_record``.  Nothing carries over between batches.  On an
error the batch is logged and skipped (``on_error="skip"``) or the query fails
(``on_error="fail"``).
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.functions.readings import TAGS_TYPE, decode, with_event_time
from meterflow.operators.json_batches import infer_schema, json_table, with_schema

log = logging.getLogger(__name__)

ON_ERROR = ("skip", "fail")


def per_batch(
    transform: Callable[[DataFrame], DataFrame],
    handle: Callable[[DataFrame, int], None],
    *,
    value: str = "value",
    keep: list[str] | None = None,
    on_error: str = "skip",
    case_sensitive: bool = True,
    schema: T.StructType | None = None,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function applying ``transform`` to each batch's parsed payloads.

    ``handle(result, batch_id)`` receives each batch's result (show it, write
    it, ...).  Empty batches are skipped.  JSON keys are case-sensitive, so by
    default columns resolve case-sensitively too (``name`` and ``Name`` are
    different fields); the setting applies to the stream's own session.  With
    ``schema`` the batch is decoded with that declared schema instead (one row
    per payload, as ``from_json`` reads it) and no inference runs.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")

    def run(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        if case_sensitive:
            batch.sparkSession.conf.set("spark.sql.caseSensitive", "true")
        try:
            if schema is not None:
                table = decode(batch, value, schema=schema, keep=keep)
            else:
                records = json_table(batch, value, keep)
                table = with_schema(records, infer_schema(records))
            handle(transform(table), batch_id)
        except Exception:
            if on_error == "fail":
                raise
            log.exception("batch %s failed and is skipped", batch_id)

    return run


def per_batch_sql(sql: str, handle: Callable[[DataFrame, int], None], *, view: str = "readings", **options) -> Callable[[DataFrame, int], None]:
    """``per_batch`` with ``sql`` over the batch, registered as ``view``, as its transform."""

    def query(table: DataFrame) -> DataFrame:
        table.createOrReplaceTempView(view)
        return table.sparkSession.sql(sql)

    return per_batch(query, handle, **options)


def as_readings(table: DataFrame) -> DataFrame:
    """A batch's inferred columns as ``name, score, tags, time`` of a decoded reading.

    Batches differ in what their devices send: scores are read as numbers in
    whatever form they came (text that is no number is null), and a field that
    no payload of the batch has is null.
    """
    sent = {f.name: f.dataType for f in table.schema.fields}
    tags = sent["tags"].names if isinstance(sent.get("tags"), T.StructType) else []

    def field(name: str, type_: str) -> Column:
        return F.col(name).try_cast(type_) if name in sent else F.lit(None).cast(type_)

    known = [(F.col("tags")[t].cast("string") if t in tags else F.lit(None).cast("string")).alias(t) for t in TAGS_TYPE.names]
    readings = table.select(field("name", "string").alias("name"), field("score", "double").alias("score"), F.struct(*known).alias("tags"), field("time", "long").alias("time"))
    return with_event_time(readings)


def show(rows: int = 20) -> Callable[[DataFrame, int], None]:
    """A handler that prints each batch's result under a banner, like the console sink."""

    def handle(result: DataFrame, batch_id: int) -> None:
        print(f"-------- batch {batch_id} --------")
        result.show(rows, truncate=False)

    return handle
