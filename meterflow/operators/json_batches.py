"""Schema-on-read for JSON payloads: inference, schema drift and per-batch jobs.

Payloads are parsed once into VARIANT values.  A payload that is a JSON
object is one record; a top-level JSON array contributes one record per
object element, as ``spark.read.json`` does.  Everything here is built-in
Spark expressions and aggregations, so inference is one distributed
aggregate (``schema_of_variant_agg``) rather than a driver-side pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.session import setting


def parse_payload(value: Column | str) -> Column:
    """The text as a VARIANT; null when it is not exactly one JSON value."""
    v = F.col(value) if isinstance(value, str) else value
    wrapped, whole = _parsed(v.cast("string"))
    return F.when(whole, F.try_variant_get(wrapped, "$[0]", "variant"))


def _parsed(text: Column) -> tuple[Column, Column]:
    """An array that starts with the text's value, and whether the text is exactly one JSON value."""
    # The text's own hash comes second only if the text is one whole value.
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))
    return wrapped, F.try_variant_get(wrapped, "$[1]", "bigint") == F.xxhash64(text)


def holds_object(text: Column | str) -> Column:
    """Whether the text is exactly one JSON object: ``is_object(parse_payload(text))``, but parsed only once."""
    t = F.col(text) if isinstance(text, str) else text
    return F.ltrim(t, F.lit(" \t\r\n")).startswith("{") & _parsed(t)[1]


def is_object(v: Column) -> Column:
    return F.startswith(F.schema_of_variant(v), F.lit("OBJECT"))


def is_array(v: Column) -> Column:
    return F.startswith(F.schema_of_variant(v), F.lit("ARRAY"))


def object_elements(v: Column) -> Column:
    """Array of the JSON objects a payload holds: itself, or an array's object elements."""
    arr = F.try_variant_get(v, "$", "array<variant>")
    return (
        F.when(is_object(v), F.array(v))
        .when(is_array(v), F.filter(arr, lambda x: F.startswith(F.schema_of_variant(x), F.lit("OBJECT"))))
        .otherwise(F.array().cast("array<variant>"))
    )


def json_records(df: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per JSON object in the payloads: ``keep..., record`` (VARIANT)."""
    carried = [F.col(c) for c in (keep or [])]
    return df.select(*carried, F.explode(object_elements(parse_payload(value))).alias("record"))


CORRUPT_RECORD = "_corrupt_record"


def json_table(df: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Payloads as ``read.json`` reads them: ``keep..., record, _corrupt_record``.

    A JSON object is one row and a top-level array one row per object element;
    any other non-blank payload (not JSON, a bare value) is one row with a
    null ``record`` and its text in ``_corrupt_record``.  Blank payloads give
    no row.
    """
    carried = [F.col(c) for c in (keep or [])]
    text = F.col(value).cast("string")
    v = parse_payload(text)
    structured = F.coalesce(is_object(v) | is_array(v), F.lit(False))
    rows = F.when(
        structured,
        F.transform(object_elements(v), lambda o: F.struct(o.alias("record"), F.lit(None).cast("string").alias(CORRUPT_RECORD))),
    ).otherwise(F.array(F.struct(F.lit(None).cast("variant").alias("record"), text.alias(CORRUPT_RECORD))))
    return df.where(F.length(F.trim(text)) > 0).select(*carried, F.inline(rows))


def _widen(dt: T.DataType) -> T.DataType:
    """Map inferred variant types to the types ``read.json`` would choose."""
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _widen(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_widen(dt.elementType))
    if isinstance(dt, T.MapType):
        return T.MapType(T.StringType(), _widen(dt.valueType))
    if isinstance(dt, (T.DecimalType, T.FloatType)):
        return T.DoubleType()
    if isinstance(dt, (T.IntegerType, T.ShortType, T.ByteType)):
        return T.LongType()
    if isinstance(dt, (T.NullType, T.VariantType)):
        return T.StringType()
    return dt


def infer_schema(records: DataFrame, column: str = "record") -> T.StructType:
    """One merged schema over all JSON objects in ``column``.

    Computed by one distributed aggregate; only the schema text reaches the
    driver.  Numbers with a fraction become DOUBLE and fields whose types
    disagree become STRING, as with ``read.json``.
    """
    with setting(records.sparkSession, "spark.sql.caseSensitive", "true"):  # else ``Name`` can vanish in ``name``
        text = records.agg(F.schema_of_variant_agg(F.col(column))).first()[0]
    if not text or not text.startswith("OBJECT"):
        return T.StructType([])
    ddl = "STRUCT" + text[len("OBJECT") :]
    ddl = ddl.replace(": OBJECT<", ": STRUCT<").replace("<OBJECT<", "<STRUCT<")
    return _widen(T.DataType.fromDDL(ddl))


def type_ddl(dt: T.DataType) -> str:
    """DDL text of a type, with field names quoted (they may hold spaces, dots or colons)."""
    if isinstance(dt, T.StructType):
        fields = ",".join("`" + f.name.replace("`", "``") + "`:" + type_ddl(f.dataType) for f in dt.fields)
        return f"struct<{fields}>"
    if isinstance(dt, T.ArrayType):
        return f"array<{type_ddl(dt.elementType)}>"
    if isinstance(dt, T.MapType):
        return f"map<{type_ddl(dt.keyType)},{type_ddl(dt.valueType)}>"
    return dt.simpleString()


def with_schema(records: DataFrame, schema: T.StructType, column: str = "record") -> DataFrame:
    """Expand VARIANT records into the columns of ``schema`` (other columns kept)."""
    others = [c for c in records.columns if c != column]
    if not schema.fields:
        return records.select(*others)
    ddl = type_ddl(schema)
    return records.select(*others, F.inline(F.array(F.try_variant_get(F.col(column), "$", ddl))))


def infer_and_parse(df: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Infer one schema from all payloads, then parse every payload under it.

    Payloads that are not JSON objects or arrays keep a row of nulls with the
    text in ``_corrupt_record``, as ``read.json`` does.
    """
    records = json_table(df, value, keep)
    schema = infer_schema(records)
    kept = [c for c in records.columns if c != "record"]
    parsed = with_schema(records, schema)
    names = distinct_names([f.name for f in schema.fields], kept)
    renamed = [F.col(f"`_{i}`").cast(distinct_fields(f.dataType)).alias(n) for i, (f, n) in enumerate(zip(schema.fields, names, strict=True))]
    return parsed.toDF(*kept, *[f"_{i}" for i in range(len(schema.fields))]).select(*[f"`{c}`" for c in kept], *renamed)


def distinct_names(names: list[str], taken: list[str] = ()) -> list[str]:
    """``names`` made unique regardless of case, which tables need.

    A name all in lower case stays; others that differ from a used one only in
    case get ``_2``, ``_3`` and so on.
    """
    used = {n.lower() for n in taken}
    out: dict[str, str] = {}
    for name in sorted(names, key=lambda n: (n != n.lower(), n)):
        new, count = name, 1
        while new.lower() in used:
            count += 1
            new = f"{name}_{count}"
        used.add(new.lower())
        out[name] = new
    return [out[n] for n in names]


def distinct_fields(type_: T.DataType) -> T.DataType:
    """A type whose nested field names are unique regardless of case."""
    if isinstance(type_, T.StructType):
        names = distinct_names([f.name for f in type_.fields])
        return T.StructType([T.StructField(n, distinct_fields(f.dataType)) for n, f in zip(names, type_.fields, strict=True)])
    if isinstance(type_, T.ArrayType):
        return T.ArrayType(distinct_fields(type_.elementType))
    return type_


def _field(record: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(record, path, type_)


def _is_number(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | F.startswith(t, F.lit("DECIMAL"))


def _is_fraction(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return t.isin("DOUBLE", "FLOAT") | F.startswith(t, F.lit("DECIMAL"))


def batch_start(ts: Column | str, size: str) -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.window(t, size).start


def batch_threshold(
    messages: DataFrame,
    size: str = "10 seconds",
    threshold: float = 50,
    *,
    value: str = "value",
    arrival: str = "timestamp",
) -> DataFrame:
    """Readings whose score is a JSON number above ``threshold``, per arrival batch.

    Columns: ``batch_start, metric, _value`` (DOUBLE), ``_timestamp`` (ms),
    ``host, rack``.  Batches are epoch-aligned ``size`` buckets of arrival time.
    """
    recs = json_records(messages, value, keep=[arrival])
    score = F.variant_get(F.col("record"), "$.score", "variant")
    return recs.where(_is_number(score) & (_field(F.col("record"), "$.score", "double") > F.lit(threshold))).select(
        batch_start(arrival, size).alias("batch_start"),
        _field(F.col("record"), "$.name", "string").alias("metric"),
        _field(F.col("record"), "$.score", "double").alias("_value"),
        _field(F.col("record"), "$.time", "bigint").alias("_timestamp"),
        _field(F.col("record"), "$.tags.host", "string").alias("host"),
        _field(F.col("record"), "$.tags.rack", "string").alias("rack"),
    )


def batch_name_counts(
    lines: DataFrame,
    size: str = "5 seconds",
    *,
    value: str = "value",
    arrival: str = "timestamp",
) -> DataFrame:
    """Readings per metric name within each arrival batch.

    Every non-blank line yields rows: one per JSON object (an array gives one
    per object element) and one null-name row for anything else.  Batches in
    which no JSON object has a ``name`` field yield nothing.  Columns:
    ``batch_start, name, total``.
    """
    text = F.regexp_replace(F.col(value).cast("string"), r"^\s+|\s+$", "")
    v = parse_payload(text)
    rows = F.when(is_object(v) | is_array(v), object_elements(v)).otherwise(
        F.array(F.lit(None).cast("variant"))
    )
    recs = lines.where(F.length(text) > 0).select(
        batch_start(arrival, size).alias("batch_start"), F.explode(rows).alias("record")
    )
    named = recs.select(
        "batch_start",
        _field(F.col("record"), "$.name", "string").alias("name"),
        F.coalesce(
            F.array_contains(F.map_keys(F.try_variant_get(F.col("record"), "$", "map<string,variant>")), "name"),
            F.lit(False),
        ).alias("has_name"),
    )
    counts = named.groupBy("batch_start", "name").agg(
        F.count(F.lit(1)).alias("total"), F.max(F.col("has_name").cast("int")).alias("has_name")
    )
    by_batch = Window.partitionBy("batch_start")
    return (
        counts.withColumn("_any_name", F.max("has_name").over(by_batch))
        .where(F.col("_any_name") == 1)
        .select("batch_start", "name", "total")
    )


def schema_drift(
    messages: DataFrame,
    size: str = "10 seconds",
    *,
    value: str = "value",
    arrival: str = "timestamp",
) -> DataFrame:
    """Per arrival batch: ``batch_start, messages, objects, fields, non_json, decimal_scores``.

    ``fields`` is the sorted list of top-level keys over the batch's JSON
    objects.  One pass and one aggregation: each message contributes its
    sorted key list, and the batch keeps the set of distinct key lists (as
    many as there are payload layouts, not messages), merged map-side.
    """
    v = parse_payload(value)
    objs = object_elements(v)
    keys = F.array_sort(
        F.array_distinct(F.flatten(F.transform(objs, lambda o: F.map_keys(F.try_variant_get(o, "$", "map<string,variant>")))))
    )
    decimals = F.size(F.filter(objs, lambda o: _is_fraction(F.variant_get(o, "$.score", "variant"))))
    per_msg = messages.select(
        batch_start(arrival, size).alias("batch_start"),
        F.size(objs).alias("n_obj"),
        decimals.alias("n_dec"),
        (~F.coalesce(is_object(v) | is_array(v), F.lit(False))).alias("non_json"),
        keys.alias("keys"),
    )
    stats = per_msg.groupBy("batch_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("n_obj").cast("long").alias("objects"),
        F.collect_set("keys").alias("layouts"),
        F.count(F.when(F.col("non_json"), 1)).alias("non_json"),
        F.sum("n_dec").cast("long").alias("decimal_scores"),
    )
    return stats.select(
        "batch_start",
        "messages",
        "objects",
        F.array_sort(F.array_distinct(F.flatten("layouts"))).alias("fields"),
        "non_json",
        "decimal_scores",
    )
