"""Joining flights to weather observations, and the checks around that join.

The model's only weather feature is the wind at the origin airport at the scheduled departure
minute. The exact join keeps every matching observation (repeated observations multiply flights);
the as-of join takes the latest observation within an hour before departure instead.

Both joins are equi-joins on small composite keys (airport, day, minute or hour), so Spark can
shuffle both sides on the key, or broadcast the weather side when adaptive execution measures it
small; a hub airport is split across days and minutes and does not form one hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.schemas import FLIGHT_COLUMNS
from delaycast.sources.lines import SCAN_FLIGHTS_SQL, SCAN_WEATHER_SQL

JOIN_COLUMNS = ["flight_line_id", "weather_line_id", *FLIGHT_COLUMNS, "wind_speed"]


def _flights(flights: DataFrame) -> DataFrame:
    return flights.withColumnRenamed("line_id", "flight_line_id")


def _observations(weather: DataFrame) -> DataFrame:
    return weather.select(F.col("line_id").alias("weather_line_id"),
                          F.col("airport_id").alias("_w_airport"), F.col("day").alias("_w_day"),
                          F.col("time").alias("_w_time"), "wind_speed")


def flight_weather_join(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Inner join of accepted flights to accepted observations at the exact departure minute.

    Keys: ``day_of_month = day``, ``scheduled_departure_time = time`` and
    ``origin_id = airport_id``, as integers; NULL keys never match; year and month are ignored.
    One row per matching pair, with both line ids, the 17 flight columns and the wind.
    """
    f = _flights(flights)
    w = _observations(weather)
    cond = ((f["day_of_month"] == w["_w_day"])
            & (f["scheduled_departure_time"] == w["_w_time"])
            & (f["origin_id"] == w["_w_airport"]))
    return f.join(w, cond, "inner").select(*JOIN_COLUMNS)


def flight_dates(flights: DataFrame) -> DataFrame:
    """Add ``flight_date`` to flights that carry their ``file_name``; drop those of undated files.

    A line has only a day of month. Late lines sit in a later file, so the flight's date is the
    latest one with that day that is not after the file's. No two neighbouring months lack a day,
    hence one of the file's month and the two before has it.
    """
    text = F.regexp_extract("file_name", "_([0-9]{4}_[0-9]{2}_[0-9]{2})_", 1)
    filed = flights.withColumn("_file", F.try_to_timestamp(text, F.lit("yyyy_MM_dd")).cast("date"))
    days = [F.date_add(F.add_months(F.trunc("_file", "month"), -back), F.col("day_of_month") - 1)
            for back in range(3)]
    fits = [F.when((F.dayofmonth(d) == F.col("day_of_month")) & (d <= F.col("_file")), d) for d in days]
    return filed.withColumn("flight_date", F.coalesce(*fits)).drop("_file").filter(
        "flight_date IS NOT NULL")


def dated_weather_join(flights: DataFrame, weather: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The exact-minute join by full date, for files of several months.

    ``flights`` have their ``file_name``; ``keep`` names flight columns to return as well. Another month's files change none of the other rows.
    """
    f = flight_dates(_flights(flights))
    w = weather.select(F.col("line_id").alias("weather_line_id"), "airport_id", "year", "month", "day",
                       "time", "wind_speed")
    same = ((F.year("flight_date") == w["year"]) & (F.month("flight_date") == w["month"])
            & (f["day_of_month"] == w["day"]) & (f["scheduled_departure_time"] == w["time"])
            & (f["origin_id"] == w["airport_id"]))
    return f.join(w, same).select("flight_line_id", "weather_line_id", "flight_date", "wind_speed",
                                  *[f[c] for c in keep])


def clock_minutes(hhmm):
    """Minutes since midnight of an HHMM clock value: hours * 60 + minutes."""
    return F.floor(hhmm / 100) * 60 + F.pmod(hhmm, F.lit(100))


def asof_weather_join(flights: DataFrame, weather: DataFrame,
                      max_gap_minutes: int = 60) -> DataFrame:
    """For each flight, the latest observation at its origin on its day, at most
    ``max_gap_minutes`` before (or at) the scheduled departure; ties go to the smallest line id.

    One row per flight line, matched or not. Observations are first reduced to one per airport, day and
    minute, and then listed in the buckets of time that they can serve (two when the gap is one bucket
    wide). So a flight meets one list of at most two observations a minute of the gap, and flights are
    never grouped: Spark can split a busy airport's flights over several tasks.
    """
    width = max(1, int(max_gap_minutes))
    f = _flights(flights).select(
        "flight_line_id", "origin_id", "day_of_month",
        clock_minutes(F.col("scheduled_departure_time")).alias("_dep"))
    w = _observations(weather).withColumn("_obs", clock_minutes(F.col("_w_time")))
    first = w.groupBy("_w_airport", "_w_day", "_obs").agg(
        F.min("weather_line_id").alias("line"), F.min_by("wind_speed", "weather_line_id").alias("wind"))
    bucket = F.floor(F.col("_obs") / width)
    lists = first.withColumn("_w_bucket", F.explode(F.array(bucket, bucket + 1))).groupBy(
        "_w_airport", "_w_day", "_w_bucket").agg(
        F.collect_list(F.struct("_obs", "line", "wind")).alias("_observations"))
    cond = ((f["origin_id"] == lists["_w_airport"]) & (f["day_of_month"] == lists["_w_day"])
            & (F.floor(f["_dep"] / width) == lists["_w_bucket"]))
    latest = F.array_max(F.filter("_observations", lambda o: o["_obs"].between(
        F.col("_dep") - width, F.col("_dep"))))
    return f.join(lists, cond, "left").withColumn("_latest", latest).select(
        "flight_line_id", F.col("_latest.line").alias("weather_line_id"),
        F.col("_latest.wind").alias("wind_speed"))


def unmatched_flights(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Accepted flights with no observation at their origin, day and departure minute."""
    f = _flights(flights)
    keys = weather.select(F.col("airport_id").alias("_w_airport"), F.col("day").alias("_w_day"),
                          F.col("time").alias("_w_time")).distinct()
    cond = ((f["day_of_month"] == keys["_w_day"])
            & (f["scheduled_departure_time"] == keys["_w_time"])
            & (f["origin_id"] == keys["_w_airport"]))
    return f.join(keys, cond, "left_anti").select(
        "flight_line_id", "origin_id", "day_of_month", "scheduled_departure_time")


def join_fanout(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Flight lines that the exact join multiplies, with their number of joined rows.

    The observations are counted per key first, so each flight meets one pre-aggregated row
    instead of all its copies.
    """
    f = _flights(flights)
    per_key = (weather.groupBy(F.col("airport_id").alias("_w_airport"),
                               F.col("day").alias("_w_day"), F.col("time").alias("_w_time"))
               .agg(F.count(F.lit(1)).alias("matches")))
    cond = ((f["day_of_month"] == per_key["_w_day"])
            & (f["scheduled_departure_time"] == per_key["_w_time"])
            & (f["origin_id"] == per_key["_w_airport"]))
    return (f.join(per_key.filter("matches >= 2"), cond, "inner")
            .select("flight_line_id", "matches"))


def weather_duplicate_keys(weather: DataFrame) -> DataFrame:
    """Join keys held by two or more observations, with the number of distinct wind values."""
    return (weather.groupBy("airport_id", "day", "time")
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.countDistinct("wind_speed").alias("wind_values"))
            .filter("observations >= 2"))


# DuckDB statements of the same results, used by the tests; they read the raw tables flight_csv
# and weather_csv.
_ACCEPTED = f"""
scan_flights AS ({SCAN_FLIGHTS_SQL}),
scan_weather AS ({SCAN_WEATHER_SQL}),
f AS (SELECT * FROM scan_flights WHERE accepted),
w AS (SELECT * FROM scan_weather WHERE accepted)"""

FLIGHT_WEATHER_JOIN_SQL = f"""
WITH {_ACCEPTED}
SELECT f.line_id AS flight_line_id, w.line_id AS weather_line_id,
       {", ".join(f"f.{c}" for c in FLIGHT_COLUMNS)}, w.wind_speed
FROM f JOIN w ON f.day_of_month = w.day AND f.scheduled_departure_time = w.time
             AND f.origin_id = w.airport_id
"""

ASOF_WEATHER_JOIN_SQL = f"""
WITH {_ACCEPTED},
cand AS (
  SELECT f.line_id AS flight_line_id, w.line_id AS weather_line_id, w.wind_speed,
         row_number() OVER (PARTITION BY f.line_id
                            ORDER BY (w.time // 100) * 60 + w.time % 100 DESC, w.line_id) AS rn
  FROM f JOIN w ON w.airport_id = f.origin_id AND w.day = f.day_of_month
   AND (w.time // 100) * 60 + w.time % 100
       BETWEEN (f.scheduled_departure_time // 100) * 60 + f.scheduled_departure_time % 100 - 60
           AND (f.scheduled_departure_time // 100) * 60 + f.scheduled_departure_time % 100
)
SELECT f.line_id AS flight_line_id, c.weather_line_id, c.wind_speed
FROM f LEFT JOIN cand c ON c.flight_line_id = f.line_id AND c.rn = 1
"""

UNMATCHED_FLIGHTS_SQL = f"""
WITH {_ACCEPTED}
SELECT f.line_id AS flight_line_id, f.origin_id, f.day_of_month, f.scheduled_departure_time
FROM f
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.airport_id = f.origin_id AND w.day = f.day_of_month
                                   AND w.time = f.scheduled_departure_time)
"""

JOIN_FANOUT_SQL = f"""
WITH joined AS ({FLIGHT_WEATHER_JOIN_SQL})
SELECT flight_line_id, count(*) AS matches FROM joined GROUP BY flight_line_id HAVING count(*) >= 2
"""

WEATHER_DUPLICATE_KEYS_SQL = f"""
WITH scan_weather AS ({SCAN_WEATHER_SQL})
SELECT airport_id, day, time, count(*) AS observations, count(DISTINCT wind_speed) AS wind_values
FROM scan_weather WHERE accepted
GROUP BY airport_id, day, time HAVING count(*) >= 2
"""

DATED_WEATHER_JOIN_SQL = f"""
WITH {_ACCEPTED},
filed AS (
  SELECT f.*, CAST(try_strptime(regexp_extract(file_name, '_([0-9]{{4}}_[0-9]{{2}}_[0-9]{{2}})_', 1),
                                '%Y_%m_%d') AS DATE) AS file_date
  FROM f JOIN flight_csv USING (line_id)),
dated AS (
  SELECT line_id, any_value(filed.origin_id) AS origin_id,
         any_value(filed.scheduled_departure_time) AS scheduled_departure_time,
         max(file_date - CAST(back AS INTEGER)) AS flight_date
  FROM filed, range(92) AS r(back)
  WHERE day(file_date - CAST(back AS INTEGER)) = day_of_month GROUP BY line_id)
SELECT d.line_id AS flight_line_id, w.line_id AS weather_line_id, d.flight_date, w.wind_speed
FROM dated d JOIN w ON w.year = year(flight_date) AND w.month = month(flight_date)
  AND w.day = day(flight_date) AND w.time = d.scheduled_departure_time AND w.airport_id = d.origin_id
"""
