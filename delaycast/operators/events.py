"""Event lines for the ``flights`` topic: numbering, encoding, merging and publishing.

An event line is 20 unquoted comma-separated fields: ``row_id``, the channel (``1`` replayed
hold-out rows, ``0`` user submissions) and the 18 enriched flight fields. Submissions leave the
fields a user does not provide empty and carry departure delay ``-1``.

Row ids are per channel and gap-free. Submission ids continue from the highest id already issued
(see ``plans.submission_intake``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.operators.numbering import consecutive_ids
from delaycast.schemas import FLIGHT_FIELDS, SUBMISSION_FIELDS
from delaycast.sources import versions
from delaycast.sources.submissions import VALIDATE_SUBMISSIONS_SQL

REPLAYED = "1"
SUBMITTED = "0"

# Where each submission field goes in a channel-0 event line (positions after row_id and
# channel); the other positions are empty except the departure delay, which is -1.
SUBMISSION_LAYOUT: list[str | None] = [
    "dayOfMonth", "dayOfWeek", "carrier", None, None, None, "origin", None, "destination",
    "scheduledDepartureTime", None, "-1", "scheduledArrivalTime", None, None,
    "crsElapsedFlightMinutes", None, "windSpeed",
]


def number_submissions(accepted: DataFrame, last_id: int | Column = 0,
                       key: str = "request_id") -> DataFrame:
    """Give accepted requests ids ``last_id + 1 .. last_id + n`` in ascending ``key`` order.

    Keeps all input columns and adds ``row_id``. Loading in two batches, the second starting from
    the first batch's highest id, gives the same ids as one load.
    """
    start = (last_id + 1) if isinstance(last_id, Column) else F.lit(int(last_id) + 1)
    return consecutive_ids(accepted, key=key, name="row_id", start=start)


def submission_event_line(row_id: Column | str = "row_id") -> Column:
    """The channel-0 event line of an accepted submission, values exactly as submitted."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    parts: list[Column] = [rid.cast("string"), F.lit(SUBMITTED)]
    for slot in SUBMISSION_LAYOUT:
        if slot is None:
            parts.append(F.lit(""))
        elif slot in SUBMISSION_FIELDS:
            parts.append(F.col(slot))
        else:
            parts.append(F.lit(slot))
    return F.concat_ws(",", *parts)


def submit_flights(accepted: DataFrame, last_id: int | Column = 0) -> DataFrame:
    """Number accepted submissions and encode them as channel-0 event lines."""
    numbered = number_submissions(accepted, last_id)
    return numbered.select("request_id", "row_id", submission_event_line().alias("value"))


def decimal_text(c: Column) -> Column:
    """A double in shortest round-trip decimal with at least one fractional digit.

    Spark's cast gives that for magnitudes between 1e-3 and 1e7 (``330.0``, ``12.5``); outside
    it switches to exponent notation, whose digits are moved past the point here.
    """
    plain = c.cast("string")
    sign = F.when(plain.startswith("-"), "-").otherwise("")
    shift = F.regexp_extract(plain, r"E(-?\d+)$", 1).try_cast("int")
    digits = F.regexp_replace(F.regexp_replace(plain, r"^-|\.0E.*$|E.*$", ""), r"\.", "")
    padded = F.rpad(digits, F.greatest(F.length(digits), shift + 1), "0")
    fraction = F.substring(padded, shift + 2, F.length(padded))
    expanded = F.concat(sign, F.when(
        shift < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -shift - 1), digits)).otherwise(
        F.concat(F.substring(padded, F.lit(1), shift + 1), F.lit("."),
                 F.when(fraction == "", "0").otherwise(fraction))))
    return F.when(plain.contains("E"), expanded).otherwise(plain)


ENRICHED_FIELDS = FLIGHT_FIELDS + [("wind_speed", "double")]


def enriched_line(columns: list[tuple[str, str]] = ENRICHED_FIELDS) -> Column:
    """The 18-field hold-out line: integers plain, doubles as decimals, NULL as empty."""
    parts = []
    for name, kind in columns:
        c = F.col(name)
        text = decimal_text(c) if kind == "double" else c.cast("string")
        parts.append(F.coalesce(text, F.lit("")))
    return F.concat_ws(",", *parts)


def holdout_lines(holdout: DataFrame) -> DataFrame:
    """Hold-out joined rows as headerless 18-field CSV lines, keyed by both line ids."""
    return holdout.select("flight_line_id", "weather_line_id", enriched_line().alias("line"))


def write_lines(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Make the ``line`` column the content of the text export at ``path``, in place of an earlier one.

    Output is parallel by default; ``single_file`` funnels it through one task and is meant for
    small exports only.
    """
    out = lines.select("line")
    if single_file:
        out = out.coalesce(1)
    versions.replace(out, path, "text")


def replay_holdout(lines: DataFrame) -> DataFrame:
    """Number exported hold-out lines 1..n by (flight_line_id, weather_line_id) as channel-1
    event lines."""
    numbered = consecutive_ids(lines, key="flight_line_id", name="row_id", start=1,
                               tie_breakers=("weather_line_id",))
    return numbered.select(
        "row_id", "flight_line_id", "weather_line_id",
        F.concat_ws(",", F.col("row_id").cast("string"), F.lit(REPLAYED), F.col("line"))
        .alias("value"))


def merge_channels(replayed: DataFrame, submitted: DataFrame) -> DataFrame:
    """All replayed and submitted event lines in one feed, duplicates kept."""
    return (replayed.select(F.lit(REPLAYED).alias("streamed"), "row_id", "value")
            .unionByName(submitted.select(F.lit(SUBMITTED).alias("streamed"), "row_id", "value")))


def publish_events(events: DataFrame, options: dict[str, str], fmt: str = "kafka") -> None:
    """Publish event lines unkeyed: ``value`` only, to a Kafka topic or (for tests) text files.

    For Kafka pass ``kafka.bootstrap.servers`` and ``topic`` in ``options``. With ``fmt="text"``
    the lines go to ``options["path"]`` ordered by channel and row id within each file.
    """
    if fmt == "kafka":
        ordered = events.sortWithinPartitions("streamed", "row_id")
        ordered.select(F.col("value").cast("string")).write.format("kafka").options(**options).save()
    else:
        (events.sortWithinPartitions("streamed", "row_id").select("value")
         .write.mode("append").format(fmt).save(options["path"]))


# DuckDB statements of the same results, used by the tests; they read the raw submissions table.
NUMBER_SUBMISSIONS_SQL = f"""
WITH v AS ({VALIDATE_SUBMISSIONS_SQL})
SELECT request_id, CAST(row_number() OVER (ORDER BY request_id) AS BIGINT) AS row_id
FROM v WHERE accepted
"""


def _submission_line_sql() -> str:
    parts = ["CAST(row_id AS VARCHAR)", "'0'"]
    for slot in SUBMISSION_LAYOUT:
        if slot is None:
            parts.append("''")
        elif slot in SUBMISSION_FIELDS:
            parts.append(slot)
        else:
            parts.append(f"'{slot}'")
    return " || ',' || ".join(parts)


SUBMIT_FLIGHTS_SQL = f"""
WITH v AS ({VALIDATE_SUBMISSIONS_SQL}),
n AS (SELECT *, CAST(row_number() OVER (ORDER BY request_id) AS BIGINT) AS row_id
      FROM v WHERE accepted)
SELECT request_id, row_id, {_submission_line_sql()} AS value FROM n
"""
