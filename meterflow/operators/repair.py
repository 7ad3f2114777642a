"""Readings recovered from records that the loader refused.

Producers slip in the form of a message more often than in what it says: a
field name in capitals, a number written as text, several readings in one
array.  The values that such a record holds are read leniently; a record that
lacks one, or holds no JSON object, stays refused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.readings import with_event_time
from meterflow.operators.json_batches import is_array, is_object, parse_payload

RECOVERED = "partition int, offset long, item int, device_id int, broker_ts timestamp, time timestamp, name string, score long, host string, rack string, other string"


def _fields(value: Column) -> Column:
    """An object's fields by name; null for anything else."""
    return F.when(is_object(value), F.try_variant_get(value, "$", "map<string,variant>"))


def _field(fields: Column, name: str) -> Column:
    """The field called ``name``, or else the first in order of spelling that differs in case only."""
    alike = F.array_sort(F.filter(F.map_keys(fields), lambda key: F.lower(key) == name))
    return F.when(F.map_contains_key(fields, name), fields[name]).otherwise(fields[F.get(alike, F.lit(0))])


def _text(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _whole(value: Column) -> Column:
    """A whole number in any notation, also as text; null if it has a fraction."""
    number = F.try_variant_get(value, "$", "string").try_cast("decimal(38,18)")
    return F.when(number == F.floor(number), number.try_cast("long"))


def recovered(quarantine: DataFrame) -> DataFrame:
    """One row per usable reading in refused records, with its 1-based ``item`` in a top-level array (1 if there is none).

    ``quarantine`` has ``partition, offset, device_id, broker_ts, value``.
    """
    carried = ["partition", "offset", "device_id", "broker_ts"]
    parsed = quarantine.select(*carried, F.explode(F.array(parse_payload("value"))).alias("parsed"))
    value = F.col("parsed")
    listed = F.when(is_array(value), F.try_variant_get(value, "$", "array<variant>")).when(is_object(value), F.array(value))
    items = parsed.select(*carried, F.posexplode(listed).alias("at", "reading"))
    # Exploding keeps each map from being built again for every field.
    found = items.select(*carried, (F.col("at") + 1).alias("item"), F.explode(F.array(_fields(F.col("reading")))).alias("fields")).where("fields is not null")
    tags = F.explode(F.array(_fields(_field(F.col("fields"), "tags")))).alias("tags")
    found = found.select(
        *carried,
        "item",
        _whole(_field(F.col("fields"), "time")).alias("time"),
        _text(_field(F.col("fields"), "name")).alias("name"),
        _whole(_field(F.col("fields"), "score")).alias("score"),
        tags,
    )
    usable = with_event_time(found).where("name is not null and score is not null and time is not null")
    named = [_text(_field(F.col("tags"), tag)).alias(tag) for tag in ("host", "rack", "other")]
    return usable.select("partition", "offset", "item", "device_id", "broker_ts", "time", "name", "score", *named)
