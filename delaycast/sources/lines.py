"""Parsers for headerless comma-separated flight, weather and event lines.

Lines are split on every comma with no quoting, each field is trimmed of Unicode white space and an
empty field becomes NULL. A line that cannot be read is not dropped: it keeps its id, gets a
``reject_reason`` and has all typed columns NULL, so rejects can go to their own output while the
rest of the job continues.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaycast.functions.text import (
    UNICODE_WHITESPACE,
    field,
    first_reason,
    parse_decimal,
    parse_int,
    split_fields,
    trim_fields,
)
from delaycast.schemas import FLIGHT_FIELDS, WEATHER_FIELD_COUNT, WEATHER_POSITIONS

FLIGHT_FIELD_COUNT = len(FLIGHT_FIELDS)
EVENT_FIELD_COUNT = 2 + FLIGHT_FIELD_COUNT + 1


def flight_checks() -> list[tuple[Column, str]]:
    """Ordered (failed, reason) checks over already typed flight columns."""
    dom, dow = F.col("day_of_month"), F.col("day_of_week")
    return [
        (dom.isNull() | ~dom.between(1, 31), "day_of_month is not an integer 1-31"),
        (dow.isNull() | ~dow.between(1, 7), "day_of_week is not an integer 1-7"),
        (F.col("carrier").isNull(), "carrier is empty"),
        (F.col("origin").isNull(), "origin is empty"),
        (F.col("destination").isNull(), "destination is empty"),
        (F.col("scheduled_departure_time").isNull(), "scheduled_departure_time is not an integer"),
        (F.col("scheduled_arrival_time").isNull(), "scheduled_arrival_time is not an integer"),
        (F.col("departure_delay_minutes").isNull(), "departure_delay_minutes is not an integer"),
        (F.col("crs_elapsed_flight_minutes").isNull(),
         "crs_elapsed_flight_minutes is not a decimal number"),
    ]


def _parse_staged(df: DataFrame, keys: list[str], text: str,
                  layout: list[tuple[str, int, str]],
                  checks: list[tuple[Column, str]]) -> DataFrame:
    """Split, clean, type and judge in separate projections.

    Each stage refers to the previous stage's columns by name, so every field is split, trimmed
    and cast once per row. ``layout`` lists (name, position, kind) with kind "int", "bigint",
    "double" or "str"; ``checks`` are evaluated over the typed columns, and the first that fails
    becomes the reject reason.
    """
    parts = df.select(*keys, split_fields(trim_fields(text)).alias("_parts"))
    raw = parts.select(*keys, F.size("_parts").alias("_fields"),
                       *[F.nullif(field(F.col("_parts"), pos), F.lit("")).alias(name)
                         for name, pos, _ in layout])
    typed = raw.select(*keys, "_fields", *[
        (parse_int(name, kind) if kind in ("int", "bigint") else
         parse_decimal(name) if kind == "double" else F.col(name)).alias(name)
        for name, _, kind in layout])
    judged = typed.select(*keys, *[n for n, _, _ in layout],
                          first_reason(*checks).alias("reject_reason"))
    return _verdict(judged, keys, [n for n, _, _ in layout])


def _verdict(judged: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Add ``accepted`` and NULL the typed columns of rejects.

    The row passes through a one-element ``inline`` generator: Catalyst cannot push a later
    filter on ``accepted`` (or a join's not-null filters) below a generator, so the parse above
    is evaluated once instead of being copied into every filter.
    """
    ok = F.col("reject_reason").isNull()
    row = F.struct(*[F.col(k) for k in keys], ok.alias("accepted"), F.col("reject_reason"),
                   *[F.when(ok, F.col(n)).alias(n) for n in names])
    return judged.select(F.inline(F.array(row)))


def scan_flights(flight_lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Read flight CSV lines into the typed 17-column flight schema.

    ``flight_lines`` has ``line_id`` and ``line``; columns named in ``keep`` (such as
    ``file_name``) are carried through. One output row per input line, with ``accepted`` and
    ``reject_reason``; fields past the 17th are ignored.
    """
    layout = [(name, i, kind) for i, (name, kind) in enumerate(FLIGHT_FIELDS)]
    checks = [(F.col("_fields") < FLIGHT_FIELD_COUNT, f"fewer than {FLIGHT_FIELD_COUNT} fields"),
              *flight_checks()]
    return _parse_staged(flight_lines, ["line_id", *keep], "line", layout, checks)


def scan_weather(weather_lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Read weather CSV lines into typed observations (station, date, time, wind, record type).

    Station, year, month, day and time must be integers and the line must have all 26 fields;
    wind that is not a finite decimal number (``M``, ``NaN``, empty) is NULL without rejecting.
    """
    ints = ("airport_id", "year", "month", "day", "time")
    layout = [(name, pos, "int" if name in ints else "double" if name == "wind_speed" else "str")
              for name, pos in WEATHER_POSITIONS.items()]
    checks = [(F.col("_fields") < WEATHER_FIELD_COUNT, f"fewer than {WEATHER_FIELD_COUNT} fields"),
              *[(F.col(n).isNull(), f"{n} is not an integer") for n in ints]]
    return _parse_staged(weather_lines, ["line_id", *keep], "line", layout, checks)


def decode_events(messages: DataFrame, keys: tuple[str, ...] = ("topic_partition", "msg_offset"),
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode 20-field event lines (``value``) into row id, channel and the 18 enriched fields.

    A message is accepted when it has exactly 20 fields, an integer row id, channel ``0`` or
    ``1`` and flight fields that pass the flight-line rules; wind is a decimal number or NULL.
    Works on batch and streaming DataFrames alike.
    """
    layout = ([("row_id", 0, "bigint"), ("streamed", 1, "str")]
              + [(name, 2 + i, kind) for i, (name, kind) in enumerate(FLIGHT_FIELDS)]
              + [("wind_speed", 2 + FLIGHT_FIELD_COUNT, "double")])
    streamed = F.col("streamed")
    checks = [(F.col("_fields") != EVENT_FIELD_COUNT, f"not {EVENT_FIELD_COUNT} fields"),
              (F.col("row_id").isNull(), "row_id is not an integer"),
              (streamed.isNull() | ~streamed.isin("0", "1"), "streamed is not 0 or 1"),
              *flight_checks()]
    return _parse_staged(messages, [*keys, *keep], "value", layout, checks)


def accepted_rows(scanned: DataFrame) -> DataFrame:
    """Accepted rows of a scan, without the verdict columns."""
    return scanned.filter("accepted").drop("accepted", "reject_reason")


# ---------------------------------------------------------------------------------------------
# DuckDB statements of the parsers, used by the tests as an independent statement of the
# same rules. Each query reads the raw table registered under its own name.

WHITESPACE_SQL = " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE)


def _clean_sql(expr: str) -> str:
    return f"nullif(trim({expr}, {WHITESPACE_SQL}), '')"


def _int_sql(expr: str, kind: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN TRY_CAST({expr} AS {kind}) END"


def _decimal_sql(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[-+]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END")


def _flight_sql(offset: int) -> tuple[list[str], list[tuple[str, str]]]:
    typed = []
    for i, (name, kind) in enumerate(FLIGHT_FIELDS):
        raw = f"r_{name}"
        if kind == "int":
            typed.append(f"{_int_sql(raw)} AS {name}")
        elif kind == "double":
            typed.append(f"{_decimal_sql(raw)} AS {name}")
        else:
            typed.append(f"{raw} AS {name}")
    checks = [
        ("day_of_month IS NULL OR day_of_month NOT BETWEEN 1 AND 31", "day_of_month is not an integer 1-31"),
        ("day_of_week IS NULL OR day_of_week NOT BETWEEN 1 AND 7", "day_of_week is not an integer 1-7"),
        ("carrier IS NULL", "carrier is empty"),
        ("origin IS NULL", "origin is empty"),
        ("destination IS NULL", "destination is empty"),
        ("scheduled_departure_time IS NULL", "scheduled_departure_time is not an integer"),
        ("scheduled_arrival_time IS NULL", "scheduled_arrival_time is not an integer"),
        ("departure_delay_minutes IS NULL", "departure_delay_minutes is not an integer"),
        ("crs_elapsed_flight_minutes IS NULL",
         "crs_elapsed_flight_minutes is not a decimal number"),
    ]
    return typed, checks


def _raw_fields_sql(offset: int) -> str:
    return ",\n         ".join(
        f"{_clean_sql(f'a[{offset + i + 1}]')} AS r_{name}" for i, (name, _) in enumerate(FLIGHT_FIELDS))


def _case_reason(checks: list[tuple[str, str]]) -> str:
    whens = " ".join(f"WHEN {cond} THEN '{reason}'" for cond, reason in checks)
    return f"CASE {whens} END"


def _verdict_select(keys: str, names: list[str]) -> str:
    cols = ",\n       ".join(f"CASE WHEN reject_reason IS NULL THEN {n} END AS {n}" for n in names)
    return (f"SELECT {keys}, reject_reason IS NULL AS accepted, reject_reason,\n       {cols}\n"
            f"FROM typed")


_F_TYPED, _F_CHECKS = _flight_sql(0)
_FLIGHT_NAMES = [n for n, _ in FLIGHT_FIELDS]

SCAN_FLIGHTS_SQL = f"""
WITH parts AS (
  SELECT line_id, string_split(line, ',') AS a FROM flight_csv
), raw AS (
  SELECT line_id, len(a) AS n,
         {_raw_fields_sql(0)}
  FROM parts
), parsed AS (
  SELECT line_id, n, {", ".join(_F_TYPED)} FROM raw
), typed AS (
  SELECT *, {_case_reason([("n < 17", "fewer than 17 fields")] + _F_CHECKS)} AS reject_reason FROM parsed
)
{_verdict_select("line_id", _FLIGHT_NAMES)}
"""

_W_NAMES = ["airport_id", "year", "month", "day", "time", "wind_speed", "record_type"]

SCAN_WEATHER_SQL = f"""
WITH parts AS (
  SELECT line_id, string_split(line, ',') AS a FROM weather_csv
), raw AS (
  SELECT line_id, len(a) AS n,
         {", ".join(f"{_clean_sql(f'a[{pos + 1}]')} AS r_{name}" for name, pos in WEATHER_POSITIONS.items())}
  FROM parts
), parsed AS (
  SELECT line_id, n,
         {", ".join(f"{_int_sql('r_' + n)} AS {n}" for n in _W_NAMES[:5])},
         {_decimal_sql('r_wind_speed')} AS wind_speed,
         r_record_type AS record_type
  FROM raw
), typed AS (
  SELECT *, {_case_reason([("n < 26", "fewer than 26 fields")] + [(f"{n} IS NULL", f"{n} is not an integer") for n in _W_NAMES[:5]])}
            AS reject_reason
  FROM parsed
)
{_verdict_select("line_id", _W_NAMES)}
"""

_E_TYPED, _E_CHECKS = _flight_sql(2)
_EVENT_NAMES = ["row_id", "streamed", *_FLIGHT_NAMES, "wind_speed"]

DECODE_EVENTS_SQL = f"""
WITH parts AS (
  SELECT topic_partition, msg_offset, string_split(value, ',') AS a FROM flight_topic
), raw AS (
  SELECT topic_partition, msg_offset, len(a) AS n,
         {_clean_sql('a[1]')} AS r_row_id, {_clean_sql('a[2]')} AS streamed,
         {_raw_fields_sql(2)},
         {_clean_sql('a[20]')} AS r_wind_speed
  FROM parts
), parsed AS (
  SELECT topic_partition, msg_offset, n, {_int_sql('r_row_id', 'BIGINT')} AS row_id, streamed,
         {", ".join(_E_TYPED)}, {_decimal_sql('r_wind_speed')} AS wind_speed
  FROM raw
), typed AS (
  SELECT *, {_case_reason([("n <> 20", "not 20 fields"), ("row_id IS NULL", "row_id is not an integer"),
                           ("streamed IS NULL OR streamed NOT IN ('0', '1')",
                            "streamed is not 0 or 1")]
                          + _E_CHECKS)} AS reject_reason
  FROM parsed
)
{_verdict_select("topic_partition, msg_offset", _EVENT_NAMES)}
"""
