"""Parsing raw responses of the metrics service.

A successful (HTTP 200) response body is CSV: a header line, then one line
per point with five fields (metric id, endpoint id, display name, UTC time
text, value).  Lines end in LF or CRLF, fields with commas or quotes are
quoted with ``"`` and an inner quote is doubled.  Failed fetches carry a
JSON error body instead.

Parsing stays in Spark: the body is split into numbered lines with
``posexplode`` and each line is parsed by ``from_csv`` with an explicit
five-column schema.  The CSV reader reads an empty field and a missing one
alike as NULL, so the field count is checked separately: quoted sections are
removed, the remaining commas are counted, and the quotes must balance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latscope.functions import parse_utc_text

FETCH_KEY = ["metric_id", "resolution", "zone_id", "range_from", "range_to"]

# The five CSV fields of a point line, in file order.
_LINE_SCHEMA = "f_metric STRING, f_endpoint STRING, f_name STRING, f_time STRING, f_value STRING"
_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def latest_successful(responses: DataFrame) -> DataFrame:
    """The latest HTTP 200 copy of each fetch (latest fetched_ts, then highest id).

    The choice is an aggregate over the small metadata columns; the payloads
    are only touched by the semi-join that keeps the chosen ids.
    """
    ok = responses.where(F.col("http_status") == 200)
    chosen = (ok.groupBy(*FETCH_KEY)
              .agg(F.max(F.struct("fetched_ts", "response_id")).alias("_best"))
              .select(F.col("_best.response_id").alias("response_id")))
    return ok.join(chosen, "response_id", "left_semi")


def payload_lines(responses: DataFrame) -> DataFrame:
    """Numbered non-empty lines after the header: response_id, resolution, line_no, raw."""
    lines = responses.select("response_id", "resolution",
                             F.posexplode(F.split(F.col("payload"), "\r?\n")).alias("_pos", "raw"))
    return (lines.where((F.col("_pos") > 0) & (F.col("raw") != ""))
            .select("response_id", "resolution", (F.col("_pos") + 1).cast("int").alias("line_no"), "raw"))


def field_count(raw: Column) -> Column:
    """Number of CSV fields of a line: commas outside quoted sections, plus one."""
    unquoted = F.regexp_replace(raw, r'"([^"]|"")*"', "")
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1


def quotes_balanced(raw: Column) -> Column:
    return ((F.length(raw) - F.length(F.replace(raw, F.lit('"'), F.lit("")))) % 2) == 0


def _good_line(p: Column, raw: Column) -> Column:
    five = (field_count(raw) == 5) & quotes_balanced(raw)
    time_ok = parse_utc_text(p["f_time"]).isNotNull() & p["f_time"].rlike(
        r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    value = p["f_value"]
    value_ok = value.isNull() | (value == "") | (value == "NaN") | value.rlike(_DECIMAL)
    return F.coalesce(five & time_ok & value_ok, F.lit(False))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed fields and a ``good`` flag to payload lines."""
    parsed = lines.withColumn("_p", F.from_csv(F.col("raw"), _LINE_SCHEMA, _CSV_OPTIONS))
    return parsed.withColumn("good", _good_line(F.col("_p"), F.col("raw")))


def good_points(parsed: DataFrame) -> DataFrame:
    """Typed points of the good lines."""
    p = F.col("_p")
    value = F.when((p["f_value"] == "") | (p["f_value"] == "NaN"), F.lit(None).cast("double")) \
             .otherwise(p["f_value"].cast("double"))
    name = F.when(p["f_name"] != "", p["f_name"])
    return parsed.where("good").select(
        "response_id", "line_no", "resolution",
        p["f_metric"].alias("metric_id"), p["f_endpoint"].alias("endpoint_id"), name.alias("api_name"),
        parse_utc_text(p["f_time"]).alias("bucket_ts"), value.alias("value"))


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Quarantined lines: response_id, line_no, raw."""
    return parsed.where(~F.col("good")).select("response_id", "line_no", "raw")


def error_message(payload: Column) -> Column:
    """``error.message`` of a JSON error body, NULL if absent or not JSON."""
    return F.get_json_object(payload, "$.error.message")
