"""DuckDB SQL reference implementations of the ingestion and merge jobs, used in tests."""

from skyledger.schemas import MEASURES
from skyledger.weather.sql import MEASURE_LIST, WITH_TABLES, parse_date

_DECIMAL = r"-?[0-9]+(\.[0-9]+)?"

# One-based field positions of the seven measures in each file layout.
_UPLOAD_FIELDS = (14, 6, 4, 19, 18, 10, 15)
_PARTNER_FIELDS = range(4, 11)


def _plain_decimal_predicate(positions) -> str:
    return " AND ".join(
        f"regexp_full_match(f[{n}], '({_DECIMAL})?')" for n in positions
    )


def _measure_casts(positions) -> str:
    return ", ".join(
        f"TRY_CAST(f[{n}] AS DOUBLE) AS {name}" for n, name in zip(positions, MEASURES)
    )


WITH_UPLOADS = f"""{WITH_TABLES},
upload_fields AS (
    SELECT *, string_split(regexp_replace(line, '\\r\\z', ''), ',') AS f
    FROM upload_lines WHERE line_no <> 1
),
judged AS (
    SELECT *, CASE WHEN len(f) < 19 THEN 'short'
                   WHEN f[1] = '' THEN 'bad_id'
                   WHEN {parse_date("f[2]")} IS NULL THEN 'bad_date'
                   WHEN NOT ({_plain_decimal_predicate(_UPLOAD_FIELDS)}) THEN 'bad_number'
                   ELSE 'good' END AS verdict
    FROM upload_fields
),
uploads AS (
    SELECT file_id, line_no, f[1] AS location_id, {parse_date("f[2]")} AS obs_date,
           {_measure_casts(_UPLOAD_FIELDS)}
    FROM judged WHERE verdict = 'good'
)"""

_WITH_PARTNER_FIELDS = """
WITH partner_fields AS (
    SELECT *, [CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END
               FOR x IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM partner_lines
)"""

UPLOAD_INGEST = f"{WITH_UPLOADS} SELECT * FROM uploads"

UPLOAD_FILE_AUDIT = f"""{WITH_UPLOADS},
contents AS (SELECT file_id, list(line ORDER BY line_no) AS content FROM upload_lines GROUP BY ALL),
copies AS (
    SELECT file_id, nullif(min(file_id) OVER (PARTITION BY content), file_id) AS copy_of
    FROM contents
)
SELECT file_id, count(verdict) AS data_lines,
       count(*) FILTER (verdict = 'good') AS good_lines,
       count(*) FILTER (verdict = 'short') AS short_lines,
       count(*) FILTER (verdict = 'bad_id') AS bad_id_lines,
       count(*) FILTER (verdict = 'bad_date') AS bad_date_lines,
       count(*) FILTER (verdict = 'bad_number') AS bad_number_lines,
       copy_of
FROM copies LEFT JOIN judged USING (file_id) GROUP BY ALL
"""

PARTNER_FILE_LOAD = f"""{_WITH_PARTNER_FIELDS}
SELECT file_id, line_no, f[1] AS district, TRY_CAST(f[2] AS INT) AS year,
       TRY_CAST(f[3] AS INT) AS month, {_measure_casts(_PARTNER_FIELDS)}
FROM partner_fields
WHERE len(f) = 10 AND f[1] <> '' AND {_plain_decimal_predicate(_PARTNER_FIELDS)}
  AND regexp_full_match(f[2], '[0-9]{{1,9}}') AND regexp_full_match(f[3], '[0-9]{{1,9}}')
"""

PARTNER_SCHEMA_INFERENCE = f"""{_WITH_PARTNER_FIELDS},
cells AS (
    SELECT file_id, line_no, CAST(unnest(range(len(f))) AS INT) AS field_no, unnest(f) AS cell
    FROM partner_fields
),
counted AS (
    SELECT h.file_id, h.field_no, h.cell AS column_name, count(v.cell) AS value_count,
           count(*) FILTER (NOT regexp_full_match(v.cell, '{_DECIMAL}')) AS text_count,
           count(*) FILTER (v.cell LIKE '%.%') AS point_count
    FROM cells h
    LEFT JOIN (SELECT * FROM cells WHERE line_no <> 1 AND cell <> '') v USING (file_id, field_no)
    WHERE h.line_no = 1 GROUP BY ALL
)
SELECT file_id, field_no, column_name,
       CASE WHEN text_count > 0 OR value_count = 0 THEN 'string'
            WHEN point_count > 0 THEN 'double' ELSE 'integer' END AS inferred_type,
       value_count, text_count
FROM counted
"""

OBSERVATION_DEDUP = f"""{WITH_TABLES},
versions AS (
    SELECT location_id, obs_date, count(*) AS versions,
           count(DISTINCT [{MEASURE_LIST}]) > 1 AS conflicting
    FROM located GROUP BY ALL
)
SELECT location_id, obs_date, row_no, {MEASURE_LIST}, v.versions, conflicting
FROM location_days JOIN versions v USING (location_id, obs_date)
"""

UPLOAD_BACKFILL_MERGE = f"""{WITH_UPLOADS}
SELECT location_id, obs_date, {MEASURE_LIST}, 'archive' AS origin FROM location_days
UNION ALL
SELECT location_id, obs_date, {MEASURE_LIST}, 'upload'
FROM uploads ANTI JOIN location_days USING (location_id, obs_date)
QUALIFY row_number() OVER (
    PARTITION BY location_id, obs_date ORDER BY file_id DESC, line_no DESC) = 1
"""

_WITH_MERGED = f"""{WITH_TABLES},
merged AS (
    SELECT location_id, obs_date, year, month, {MEASURE_LIST}, message_id FROM in_force
    UNION ALL
    SELECT location_id, obs_date, year, month, {MEASURE_LIST}, NULL
    FROM location_days ANTI JOIN last_messages USING (location_id, obs_date)
)"""

OBSERVATION_UPSERT = f"{_WITH_MERGED} SELECT * EXCLUDE (year, month) FROM merged"

DISTRICT_MONTHLY_REFRESH = f"""{_WITH_MERGED},
touched AS (
    SELECT DISTINCT district, year, month, true AS hit
    FROM last_messages JOIN districts USING (location_id)
)
SELECT district, year, month, count(*) AS location_days,
       sum(precipitation_hours) AS total_precipitation,
       avg(temperature_2m_mean) AS mean_temperature, count(hit) > 0 AS refreshed
FROM merged JOIN districts USING (location_id) LEFT JOIN touched USING (district, year, month)
WHERE year >= 2015 GROUP BY ALL
"""

TRUNCATED_DELIVERY_CHECK = """
WITH lines AS (
    SELECT 'raw' AS layout, *, CAST(len(string_split(line, ',')) AS INT) AS field_count
    FROM upload_lines
    UNION ALL
    SELECT 'prepared', *,
           CAST(len(string_split(regexp_replace(line, '"[^"]*"?', '', 'g'), ',')) AS INT)
    FROM partner_lines
),
contents AS (
    SELECT layout, file_id, list(line ORDER BY line_no) AS texts, max(line_no) AS last_line,
           arg_max(field_count, line_no) AS field_count
    FROM lines GROUP BY layout, file_id
)
SELECT layout, file_id, line_no, 'short_line' AS finding, field_count,
       CAST(NULL AS BIGINT) AS fuller_file_id
FROM lines WHERE if(layout = 'raw', field_count < 19 AND line_no <> 1, field_count < 10)
UNION ALL
SELECT a.layout, a.file_id, a.last_line, 'short_file', a.field_count, min(b.file_id)
FROM contents a JOIN contents b ON a.layout = b.layout AND a.texts[2] = b.texts[2]
WHERE len(b.texts) > len(a.texts) AND b.texts[:len(a.texts)] = a.texts
GROUP BY ALL
"""
