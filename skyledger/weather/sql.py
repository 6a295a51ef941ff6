"""Shared DuckDB SQL expressions and CTEs for the reference queries.

Each package reimplements its queries in a `sql` module, favouring simplicity over
scalability. Tests compare the Spark results with these reference queries.
"""

from skyledger.schemas import MEASURES, OBSERVATION_FIELDS

MEASURE_LIST = ", ".join(MEASURES)


def to_micros(column: str) -> str:
    """Return SQL that converts a double column to an exact integer number of millionths."""
    return f"CAST(CAST({column} AS DECIMAL(28, 6)) * 1000000 AS HUGEINT)"


def exact_sum(column: str) -> str:
    """Return SQL for the exact sum of a column's values rounded to six decimal places."""
    return f"(sum({to_micros(column)}) / 1e6)"


def exact_avg(column: str) -> str:
    """Return SQL for the mean of a column's values rounded to six decimal places."""
    return f"(sum({to_micros(column)}) / (count({column}) * 1e6))"


def distance_km(a: str, b: str) -> str:
    """Return SQL for the haversine distance between the coordinates of two table aliases."""
    return f"""(2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians({a}.latitude - {b}.latitude) / 2), 2)
        + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
          * pow(sin(radians({a}.longitude - {b}.longitude) / 2), 2)))))"""


def _finite_or_null(columns) -> str:
    return ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in columns
    )


def parse_date(column: str) -> str:
    """Return SQL that parses an M/D/YYYY string as a date, or null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({column}, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}')
                     AND {column} NOT LIKE '%/0000'
                THEN CAST(try_strptime({column}, '%m/%d/%Y') AS DATE) END"""


def _date_part(position: int) -> str:
    part = f"split_part(date, '/', {position})"
    return f"CASE WHEN regexp_full_match({part}, '[0-9]{{1,9}}') THEN TRY_CAST({part} AS INT) END"


_DOUBLE_COLUMNS = [
    name for name, dtype in OBSERVATION_FIELDS.items() if dtype == "double"
]
_DATE_EXPRESSIONS = f"{parse_date('date')} AS obs_date, {_date_part(3)} AS year, {_date_part(1)} AS month"

# Opens a WITH clause; a query may append more CTEs after a comma.
WITH_TABLES = f"""
WITH RECURSIVE
current_locations AS (
    SELECT * FROM locations WHERE location_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY row_no DESC) = 1
),
districts AS (
    SELECT location_id, city_name AS district FROM current_locations WHERE city_name IS NOT NULL
),
sites AS (
    SELECT location_id, latitude, longitude, elevation FROM current_locations
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
),
readings AS (SELECT * REPLACE ({_finite_or_null(_DOUBLE_COLUMNS)}), {_DATE_EXPRESSIONS} FROM observations),
weather AS (
    SELECT * FROM readings JOIN districts USING (location_id)
    WHERE year IS NOT NULL AND month IS NOT NULL
),
dated_weather AS (SELECT * FROM weather WHERE obs_date IS NOT NULL),
located AS (SELECT * FROM readings WHERE location_id IS NOT NULL AND obs_date IS NOT NULL),
location_days AS (
    SELECT * FROM located
    QUALIFY row_number() OVER (PARTITION BY location_id, obs_date ORDER BY row_no DESC) = 1
),
location_months AS (
    SELECT location_id, year, month, avg(temperature_2m_mean) AS mean_temperature
    FROM location_days GROUP BY ALL HAVING count(temperature_2m_mean) >= 20
),
messages AS (
    SELECT * REPLACE ({_finite_or_null(MEASURES)}), {_DATE_EXPRESSIONS} FROM (SELECT DISTINCT * FROM observation_feed)
),
last_messages AS (
    SELECT * FROM messages WHERE location_id IS NOT NULL AND obs_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_id, obs_date ORDER BY sent_at DESC, message_id DESC) = 1
),
in_force AS (SELECT * FROM last_messages WHERE kind IS DISTINCT FROM 'retraction')"""
