"""Alert text: rendering window alerts and parsing them back from the alert topic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.session import utc_from_text, utc_text

# Wall-clock format of window bounds in the alert text, always UTC.
ALERT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# ISO-8601 format with milliseconds of window bounds in JSON alerts.
ALERT_ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

ALERT_JSON_SCHEMA = T.StructType(
    [
        T.StructField("start", T.StringType()),
        T.StructField("end", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("score_avg", T.DoubleType()),
    ]
)

# {start, end, name, mean}: the name is everything between the second comma and the last.
_TEXT_FORM = (
    r"^\s*\{\s*(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\s*,\s*"
    r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\s*,\s*(.*?)\s*,\s*([^,{}\s]+)\s*\}\s*$"
)


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def alert_text(start: Column | str, end: Column | str, name: Column | str, score_avg: Column | str) -> Column:
    """``{start, end, name, score_avg}`` with UTC times and ``null`` for a null name.

    This is the text of a struct cast to string, pinned to UTC.
    """
    return F.concat(
        F.lit("{"),
        utc_text(_c(start), ALERT_TIME_FORMAT),
        F.lit(", "),
        utc_text(_c(end), ALERT_TIME_FORMAT),
        F.lit(", "),
        F.coalesce(_c(name), F.lit("null")),
        F.lit(", "),
        F.coalesce(_c(score_avg).cast("string"), F.lit("null")),
        F.lit("}"),
    )


def alert_json(start: Column | str, end: Column | str, name: Column | str, score_avg: Column | str) -> Column:
    """Compact JSON alert: start and end as ISO-8601 UTC text, name (omitted when null), score_avg."""
    return F.to_json(
        F.struct(
            utc_text(_c(start), ALERT_ISO_FORMAT).alias("start"),
            utc_text(_c(end), ALERT_ISO_FORMAT).alias("end"),
            _c(name).alias("name"),
            _c(score_avg).alias("score_avg"),
        )
    )


_DECIMAL = r"^-?\d+(\.\d+)?([eE][-+]?\d+)?$"
_ISO_TIME = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d"


def parse_alert(value: Column | str) -> Column:
    """Parse alert text in either form into a struct.

    Fields: ``window_start, window_end, name, score_avg, parsed``.  The text
    form is ``{start, end, name, mean}`` with UTC times; the JSON form has
    ``start``, ``end`` (ISO-8601), ``name`` and ``score_avg``.  Any other
    value gives ``parsed`` false and null fields.
    """
    v = _c(value).cast("string")
    t_start = utc_from_text(F.regexp_extract(v, _TEXT_FORM, 1), ALERT_TIME_FORMAT)
    t_end = utc_from_text(F.regexp_extract(v, _TEXT_FORM, 2), ALERT_TIME_FORMAT)
    t_name_raw = F.regexp_extract(v, _TEXT_FORM, 3)
    t_name = F.when(t_name_raw != F.lit("null"), t_name_raw)
    t_mean_raw = F.regexp_extract(v, _TEXT_FORM, 4)
    t_mean = F.when(t_mean_raw.rlike(_DECIMAL), t_mean_raw.try_cast("double"))
    text_ok = v.rlike(_TEXT_FORM) & t_start.isNotNull() & t_end.isNotNull() & t_mean.isNotNull()

    # Text after the object would go unnoticed; the second field is only reached without any.
    wrapped_schema = T.StructType([T.StructField("alert", ALERT_JSON_SCHEMA), T.StructField("end", T.IntegerType())])
    wrapped = F.from_json(F.concat(F.lit('{"alert":'), v, F.lit(',"end":1}')), wrapped_schema, {"allowSingleQuotes": "false"})
    j = F.when(wrapped["end"] == 1, wrapped["alert"])
    j_start = F.when(j["start"].rlike(_ISO_TIME), F.try_to_timestamp(j["start"]))
    j_end = F.when(j["end"].rlike(_ISO_TIME), F.try_to_timestamp(j["end"]))
    json_ok = (
        F.coalesce(~text_ok, F.lit(True))
        & j_start.isNotNull()
        & j_end.isNotNull()
        & j["score_avg"].isNotNull()
    )
    ok = F.coalesce(text_ok, F.lit(False)) | F.coalesce(json_ok, F.lit(False))
    return F.struct(
        F.when(text_ok, t_start).when(json_ok, j_start).alias("window_start"),
        F.when(text_ok, t_end).when(json_ok, j_end).alias("window_end"),
        F.when(text_ok, t_name).when(json_ok, j["name"]).alias("name"),
        F.when(text_ok, t_mean).when(json_ok, j["score_avg"]).alias("score_avg"),
        ok.alias("parsed"),
    )
