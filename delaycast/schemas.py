"""Record layouts: field names, their order in text lines, and declared table schemas."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 fields of a flight record, in the order they appear in a flight CSV line, with the type
# each is read as ("int", "str" or "double").
FLIGHT_FIELDS: list[tuple[str, str]] = [
    ("day_of_month", "int"),
    ("day_of_week", "int"),
    ("carrier", "str"),
    ("tail_number", "str"),
    ("flight_number", "str"),
    ("origin_id", "int"),
    ("origin", "str"),
    ("destination_id", "int"),
    ("destination", "str"),
    ("scheduled_departure_time", "int"),
    ("actual_departure_time", "int"),
    ("departure_delay_minutes", "int"),
    ("scheduled_arrival_time", "int"),
    ("actual_arrival_time", "int"),
    ("arrival_delay_minutes", "int"),
    ("crs_elapsed_flight_minutes", "double"),
    ("distance", "int"),
]
FLIGHT_COLUMNS = [name for name, _ in FLIGHT_FIELDS]

# Flight fields that must be present (and parse) for a line to be accepted.
REQUIRED_FLIGHT_FIELDS = [
    "day_of_month", "day_of_week", "carrier", "origin", "destination",
    "scheduled_departure_time", "scheduled_arrival_time", "departure_delay_minutes",
    "crs_elapsed_flight_minutes",
]

# An enriched flight is the 17 flight fields plus the wind speed of the matched observation.
ENRICHED_COLUMNS = FLIGHT_COLUMNS + ["wind_speed"]

# An event line is row_id, the channel ("1" replayed, "0" submitted) and the 18 enriched fields.
EVENT_COLUMNS = ["row_id", "streamed"] + ENRICHED_COLUMNS

# A stored prediction is the 20 event fields, the true label and the predicted class.
PREDICTION_COLUMNS = EVENT_COLUMNS + ["actual", "prediction"]

# Positions of the weather fields this package reads from a 26-field observation line.
WEATHER_FIELD_COUNT = 26
WEATHER_POSITIONS = {
    "airport_id": 0, "year": 1, "month": 2, "day": 3, "time": 4,
    "wind_speed": 16, "record_type": 23,
}

# The nine fields of a flight submission, in the order they map onto an event line.
SUBMISSION_FIELDS = [
    "dayOfMonth", "dayOfWeek", "carrier", "origin", "destination",
    "scheduledDepartureTime", "scheduledArrivalTime", "crsElapsedFlightMinutes", "windSpeed",
]

# Feed rows: stored prediction column -> camelCase feed name, in feed order.
FEED_FIELDS: list[tuple[str, str]] = [
    ("row_id", "rowId"),
    ("streamed", "streamed"),
    ("day_of_month", "dayOfMonth"),
    ("day_of_week", "dayOfWeek"),
    ("carrier", "carrier"),
    ("origin", "origin"),
    ("destination", "destination"),
    ("scheduled_departure_time", "scheduledDepartureTime"),
    ("departure_delay_minutes", "departureDelayMinutes"),
    ("scheduled_arrival_time", "scheduledArrivalTime"),
    ("crs_elapsed_flight_minutes", "crsElapsedFlightMinutes"),
    ("wind_speed", "windSpeed"),
    ("prediction", "prediction"),
]

CATEGORY_FEATURES = ["carrier", "origin", "destination"]

_SPARK_TYPES = {"int": T.IntegerType(), "str": T.StringType(), "double": T.DoubleType()}


def flight_struct_fields() -> list[T.StructField]:
    return [T.StructField(n, _SPARK_TYPES[k]) for n, k in FLIGHT_FIELDS]


LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType()),
])

TOPIC_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

SUBMISSIONS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])

PREDICTION_LOG_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(n, T.StringType()) for n in EVENT_COLUMNS[1:]]
    + [T.StructField("actual", T.DoubleType()), T.StructField("prediction", T.DoubleType())]
)

TABLE_SCHEMAS = {
    "flight_csv": LINES_SCHEMA,
    "weather_csv": LINES_SCHEMA,
    "flight_topic": TOPIC_SCHEMA,
    "submissions": SUBMISSIONS_SCHEMA,
    "prediction_log": PREDICTION_LOG_SCHEMA,
}
