"""DuckDB reference queries that tests use to verify the output of the file jobs."""

from skyledger.reports.sql import DISTRICT_MONTHLY_STATS, WITH_REPORTS
from skyledger.weather.sql import MEASURE_LIST, WITH_TABLES

PREPARE_WEATHER_JOB = (
    f"{WITH_TABLES} SELECT district, year, month, {MEASURE_LIST} FROM weather"
)

RECENT_EXTRACT_JOB = f"""{WITH_TABLES}
SELECT district, year, month, precipitation_hours, temperature_2m_mean AS temperature_mean
FROM weather WHERE year >= 2015
"""

DISTRICT_MONTHLY_STATS_JOB = DISTRICT_MONTHLY_STATS

PEAK_PRECIPITATION_MONTH_JOB = f"{WITH_REPORTS} SELECT * FROM peak_month"

RADIATION_SHARE_JOB = f"{WITH_REPORTS} SELECT * FROM radiation_share"

WEEKLY_MAX_POSITIONAL_JOB = f"{WITH_REPORTS} SELECT * FROM positional_weeks"

WEEKLY_MAX_CALENDAR_JOB = f"""{WITH_REPORTS}
SELECT year, month, (day(obs_date) + 6) // 7 AS week,
       max(temperature_2m_max) AS weekly_max_temperature
FROM hot_rows WHERE obs_date IS NOT NULL GROUP BY ALL
"""

ALL_REPORTS_RESTARTABLE_RUN = f"""{WITH_REPORTS}
SELECT 'district_precipitation' AS report, concat_ws(',', district, year, month) AS row_key,
       total_precipitation AS figure
FROM district_stats
UNION ALL
SELECT 'district_temperature', concat_ws(',', district, year, month), mean_temperature
FROM district_stats
UNION ALL
SELECT 'peak_month', concat_ws(',', year, month), total_precipitation FROM peak_month
UNION ALL
SELECT 'radiation_share', CAST(month AS VARCHAR), percentage_above_15_MJ FROM radiation_share
UNION ALL
SELECT 'weekly_max', concat_ws(',', year, month, week), weekly_max_temperature
FROM positional_weeks
"""

WEATHER_WAREHOUSE_LOAD = f"""{WITH_TABLES}
SELECT year, month, count(*) AS row_count, count(DISTINCT district) AS district_count,
       sum(precipitation_hours) AS total_precipitation,
       avg(temperature_2m_mean) AS mean_temperature
FROM weather GROUP BY ALL
"""
