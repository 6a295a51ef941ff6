"""Batch DuckDB reference queries that tests compare with the streaming jobs' final tables."""

from skyledger.ingest.sql import WITH_UPLOADS
from skyledger.weather.sql import MEASURE_LIST, WITH_TABLES

_WITH_REPORTS = f"""{WITH_TABLES},
reports AS (
    SELECT * FROM messages JOIN districts USING (location_id)
    WHERE kind = 'report' AND year IS NOT NULL AND month IS NOT NULL
)"""

STREAM_PREPARE_WEATHER = f"""{_WITH_REPORTS}
SELECT message_id, district, year, month, {MEASURE_LIST} FROM reports
"""

STREAM_UPLOAD_INGEST = f"""{WITH_UPLOADS}
SELECT district, CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month,
       count(*) AS row_count, sum(precipitation_hours) AS total_precipitation
FROM uploads JOIN districts USING (location_id) GROUP BY ALL
"""

STREAM_DISTRICT_MONTHLY_STATS = f"""{WITH_TABLES}
SELECT district, year, month, count(*) AS location_days,
       sum(precipitation_hours) AS total_precipitation,
       avg(temperature_2m_mean) AS mean_temperature
FROM in_force JOIN districts USING (location_id) WHERE year >= 2015 GROUP BY ALL
"""

STREAM_RADIATION_SHARE = f"""{_WITH_REPORTS}
SELECT month, count(*) AS row_count,
       sum(CAST(shortwave_radiation > 15 AS INT)) / count(*) * 100 AS percentage_above_15_MJ
FROM (SELECT month, shortwave_radiation FROM weather
      UNION ALL SELECT month, shortwave_radiation FROM reports)
GROUP BY month
"""

STREAM_WEEKLY_MAX = f"""{_WITH_REPORTS},
timed AS (
    SELECT *, CAST(date_trunc('week', obs_date) AS DATE) AS week_start,
           epoch_us(sent_at) >= epoch_us(CAST(week_start + 10 AS TIMESTAMP)) AS late
    FROM reports WHERE obs_date IS NOT NULL
)
SELECT district, week_start, count(*) FILTER (NOT late) AS on_time_reports,
       count(*) FILTER (late) AS late_reports,
       max(temperature_2m_max) FILTER (NOT late) AS weekly_max_temperature
FROM timed GROUP BY district, week_start
"""

STREAM_LATEST_CONDITIONS = f"""{WITH_TABLES}
SELECT location_id, obs_date, message_id, {MEASURE_LIST} FROM in_force
QUALIFY obs_date = max(obs_date) OVER (PARTITION BY location_id)
"""

STREAM_RECORD_ALERTS = f"""{WITH_TABLES},
records AS (
    SELECT location_id, month, max(temperature_2m_max) AS archived_record FROM located GROUP BY ALL
)
SELECT message_id, location_id, obs_date, temperature_2m_max, archived_record
FROM messages JOIN records USING (location_id, month)
WHERE kind = 'report' AND obs_date IS NOT NULL AND temperature_2m_max > archived_record
"""

STREAM_DRY_SPELLS = f"""{WITH_TABLES},
dry AS (
    SELECT location_id, obs_date, obs_date - CAST(row_number() OVER (
        PARTITION BY location_id ORDER BY obs_date) AS INT) AS run
    FROM in_force WHERE precipitation_hours = 0
),
spells AS (
    SELECT location_id, min(obs_date) AS start_date, max(obs_date) AS end_date,
           CAST(count(*) AS INT) AS dry_days
    FROM dry GROUP BY location_id, run HAVING count(*) >= 5
)
SELECT *, NOT EXISTS (
    SELECT 1 FROM in_force f WHERE f.location_id = s.location_id AND f.obs_date > s.end_date
) AS ongoing
FROM spells s
"""

STREAM_REPORTING_SESSIONS = f"""{WITH_TABLES},
spaced AS (
    SELECT location_id, sent_at, epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER (
        PARTITION BY location_id ORDER BY sent_at) AS silence
    FROM messages WHERE location_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (silence > 36 * 3600e6) OVER (
        PARTITION BY location_id ORDER BY sent_at) AS session_no
    FROM spaced
)
SELECT location_id, make_timestamp(epoch_us(min(sent_at))) AS first_sent,
       make_timestamp(epoch_us(max(sent_at))) AS last_sent, count(*) AS message_count
FROM numbered GROUP BY location_id, session_no
"""

STREAM_CORRECTION_PAIRS = f"""{WITH_TABLES}
SELECT c.message_id AS correction_id, r.message_id AS report_id, location_id, obs_date,
       (epoch_us(c.sent_at) - epoch_us(r.sent_at)) // 1000000 AS delay_seconds,
       r.temperature_2m_mean AS reported_temperature,
       c.temperature_2m_mean AS corrected_temperature
FROM messages c JOIN messages r USING (location_id, obs_date)
WHERE c.kind = 'correction' AND r.kind = 'report' AND r.sent_at <= c.sent_at
QUALIFY row_number() OVER (
    PARTITION BY c.message_id ORDER BY r.sent_at DESC, r.message_id DESC) = 1
"""
