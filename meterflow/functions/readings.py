"""Decoding and encoding of device readings.

A reading is one JSON object per message::

    {"time": <epoch ms>, "name": <metric>, "score": <integer>,
     "tags": {"host": ..., "rack": ..., "other": ...}}

Decoding keeps one output row per message, valid or not: a payload that is
not a JSON object gives all-null fields, and a field of the wrong JSON type
is null while the other fields stay.  Field names match case-sensitively.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The sample reading the stream jobs derive their schema from.
READING_SAMPLE = '{"name": "fan_rpm", "score": 7, "time": 1772438400000, "tags": {"host": "h-01", "other": "-", "rack": "r-a"}}'

TAGS_TYPE = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("other", T.StringType()),
        T.StructField("rack", T.StringType()),
    ]
)

# Schema inferred from READING_SAMPLE: fields in alphabetical order, integers as BIGINT.
READING_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("tags", TAGS_TYPE),
        T.StructField("time", T.LongType()),
    ]
)

CORRUPT_COLUMN = "_corrupt_record"

# Marks the end of a payload while it is parsed.
END_FIELD = "_end"

READING_FIELDS = ["time", "name", "score", "tags"]


def schema_from_sample(spark: SparkSession, sample: str = READING_SAMPLE) -> T.StructType:
    """Derive a stream schema from one example record, as ``read.json`` would."""
    ddl = spark.range(1).select(F.schema_of_json(F.lit(sample))).first()[0]
    return T.DataType.fromDDL(ddl)


def payload(value: Column | str = "value") -> Column:
    """The message body as text (Kafka values are bytes; UTF-8 is assumed)."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def decode(
    df: DataFrame,
    value: Column | str = "value",
    *,
    schema: T.StructType = READING_SCHEMA,
    keep: list[str] | None = None,
    corrupt: str | None = None,
    trim: bool = False,
) -> DataFrame:
    """Parse JSON payloads into one column per schema field.

    ``keep`` names input columns carried through in front of the fields.
    ``corrupt``, when given, names a boolean column that is true for text
    that is not one JSON object or that holds a field of the wrong type.
    ``trim`` strips white space (carriage returns included) around the text.

    Text that is not one whole JSON object (truncated, an array, a bare word)
    gives all fields null.  The payload is parsed once; the parsed struct is
    expanded by a generator so the optimizer cannot copy ``from_json`` into
    every later predicate on its fields.
    """
    text = payload(value)
    if trim:
        text = F.regexp_replace(text, r"^\s+|\s+$", "")
    # The payload is parsed as the first of two array elements.  The second one holds the payload's
    # own hash, so it is only found there when the payload is exactly one JSON value.
    element = T.StructType([*_as_sent(schema).fields, T.StructField(END_FIELD, T.LongType())])
    parse_schema = T.StructType([T.StructField("reading", T.ArrayType(element)), T.StructField(CORRUPT_COLUMN, T.StringType())])
    options = {"columnNameOfCorruptRecord": CORRUPT_COLUMN, "allowSingleQuotes": "false"}
    wrapped = F.concat(F.lit('{"reading":['), F.col("_text"), F.lit(f',{{"{END_FIELD}":'), F.xxhash64("_text").cast("string"), F.lit("}]}"))
    carried = [F.col(c) for c in (keep or [])]
    staged = df.select(*carried, text.alias("_text")).select(
        *carried, "_text", F.from_json(wrapped, parse_schema, options).alias("_parsed")
    )
    p = F.col("_parsed")
    ends = F.get(p["reading"], F.lit(1))[END_FIELD].eqNullSafe(F.xxhash64("_text"))
    # Null unless the payload is one whole object.  Decided once, not in every field: Java runs a method that grows too long uncompiled.
    whole = staged.select(*carried, "_text", F.when(ends, F.get(p["reading"], F.lit(0))).alias("_reading"), p[CORRUPT_COLUMN].isNotNull().alias("_bad"))
    reading = F.col("_reading")
    fields = [_typed(reading[f.name], f.dataType).alias(f.name) for f in schema.fields]
    if not corrupt:
        # The generator keeps the optimizer from copying the parse into every later predicate.
        return whole.select(*carried, F.inline(F.array(F.struct(*fields))))
    # A text field sent as something else than text or null shows as a text that went missing.
    sent = [_count(reading[f.name], f.dataType, lambda v: v.isNotNull() & ~F.is_variant_null(v)) for f in schema.fields]
    broken = (F.length("_text") > 0) & (reading.isNull() | F.col("_bad"))
    checks = [F.coalesce(broken, F.lit(False)).alias("_broken"), _total(sent).alias("_sent")]
    parsed = whole.select(*carried, F.inline(F.array(F.struct(*fields, *checks))))
    kept = _total([_count(F.col(f.name), f.dataType, Column.isNotNull) for f in schema.fields])
    flag = F.col("_broken") | (F.col("_sent") > kept)
    return parsed.select(*carried, *[f.name for f in schema.fields], flag.alias(corrupt))


def _as_sent(type_: T.DataType) -> T.DataType:
    """The type with text fields as VARIANT."""
    if isinstance(type_, T.StructType):
        return T.StructType([T.StructField(f.name, _as_sent(f.dataType)) for f in type_.fields])
    return T.VariantType() if isinstance(type_, T.StringType) else type_


def _typed(value: Column, type_: T.DataType) -> Column:
    """A value parsed as ``_as_sent`` says, in its own type; text fields that hold no text are null."""
    if isinstance(type_, T.StructType):
        inner = F.struct(*[_typed(value[f.name], f.dataType).alias(f.name) for f in type_.fields])
        return F.when(value.isNotNull(), inner)
    if isinstance(type_, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    return value


def _count(value: Column, type_: T.DataType, test: Callable[[Column], Column]) -> Column:
    """How many text fields at or below ``value`` pass ``test``."""
    if isinstance(type_, T.StructType):
        return _total([_count(value[f.name], f.dataType, test) for f in type_.fields])
    return F.coalesce(test(value), F.lit(False)).cast("int") if isinstance(type_, T.StringType) else F.lit(0)


def _total(counts: list[Column]) -> Column:
    return functools.reduce(Column.__add__, counts, F.lit(0))


# Epoch milliseconds that a TIMESTAMP, a 64-bit count of microseconds, can hold.
MAX_EVENT_MS = (2**63 - 1) // 1000
MIN_EVENT_MS = -MAX_EVENT_MS


def with_event_time(df: DataFrame, millis: str = "time") -> DataFrame:
    """Replace epoch milliseconds in ``millis`` by a TIMESTAMP (a plain cast would read seconds).

    Values outside the TIMESTAMP range become null rather than failing the job.
    """
    ms = F.col(millis)
    return df.withColumn(millis, F.when(ms.between(MIN_EVENT_MS, MAX_EVENT_MS), F.timestamp_millis(ms)))


def decode_readings(
    df: DataFrame,
    value: Column | str = "value",
    *,
    keep: list[str] | None = None,
    schema: T.StructType = READING_SCHEMA,
    corrupt: str | None = None,
    trim: bool = False,
) -> DataFrame:
    """Decode reading payloads into ``keep..., time, name, score, tags[, corrupt]``.

    ``time`` is the event time as a TIMESTAMP built from epoch milliseconds.
    """
    decoded = decode(df, value, schema=schema, keep=keep, corrupt=corrupt, trim=trim)
    cols = list(keep or []) + READING_FIELDS + ([corrupt] if corrupt else [])
    return with_event_time(decoded).select(*cols)


def encode_reading(
    name: Column | str = "name",
    score: Column | str = "score",
    tags: Column | str = "tags",
    time: Column | str = "time",
) -> Column:
    """Compact JSON text of a reading: keys name, score, tags, time; nulls left out.

    ``time`` is the event TIMESTAMP; it is written as epoch milliseconds.
    """
    t = F.col(time) if isinstance(time, str) else time
    return F.to_json(
        F.struct(
            F.col(name).alias("name") if isinstance(name, str) else name.alias("name"),
            F.col(score).alias("score") if isinstance(score, str) else score.alias("score"),
            F.col(tags).alias("tags") if isinstance(tags, str) else tags.alias("tags"),
            F.unix_millis(t).alias("time"),
        )
    )


def encode_row(*cols: str) -> Column:
    """Compact JSON of the given columns (all columns when none are named); nested fields kept."""
    return F.to_json(F.struct(*(cols or ("*",))))


def device_id(key: Column | str = "key") -> Column:
    """A 4-byte big-endian Kafka key as a signed 32-bit integer; null for other lengths."""
    k = F.col(key) if isinstance(key, str) else key
    return _signed32(k)


def _signed32(k: Column) -> Column:
    unsigned = F.conv(F.hex(k), 16, 10).cast("long")
    signed = F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned)
    return F.when(F.octet_length(k) == 4, signed.cast("int"))


def int_key(k: Column | str) -> Column:
    """Encode an integer 0 <= k < 2**31 as a 4-byte big-endian Kafka key."""
    c = F.col(k) if isinstance(k, str) else k
    return F.unhex(F.lpad(F.hex(c.cast("long")), 8, "0"))
