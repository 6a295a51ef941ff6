"""DuckDB SQL reference implementations of the standard reports, used in tests."""

from skyledger.weather.sql import WITH_TABLES, exact_avg, exact_sum, to_micros


def _rounded_aggregate_sql(column: str, divisor: str) -> str:
    total = f"sum({to_micros(column)})"
    hundredths = f"(abs({total}) + 5000 * {divisor}) // nullif(10000 * {divisor}, 0)"
    return f"sign({total}) * ({hundredths}) / 100"


_MONTH_ORDINAL = "month || CASE month WHEN 1 THEN 'st' WHEN 2 THEN 'nd' WHEN 3 THEN 'rd' ELSE 'th' END"

WITH_REPORTS = f"""{WITH_TABLES},
district_stats AS (
    SELECT district, year, month,
           {_rounded_aggregate_sql("precipitation_hours", "1")} AS total_precipitation,
           {_rounded_aggregate_sql("temperature_2m_mean", "count(temperature_2m_mean)")} AS mean_temperature
    FROM weather WHERE year >= 2015 GROUP BY ALL
),
months AS (
    SELECT year, month, count(*) AS row_count,
           {exact_sum("precipitation_hours")} AS total_precipitation,
           {exact_avg("temperature_2m_max")} AS avg_max_temp
    FROM weather GROUP BY ALL
),
peak_month AS (
    SELECT year, month, total_precipitation,
           {_MONTH_ORDINAL} || ' month in ' || year || ' had the highest total precipitation' AS sentence
    FROM months WHERE total_precipitation > 0
    ORDER BY total_precipitation DESC, year || '-' || month LIMIT 1
),
radiation_share AS (
    SELECT month,
           sum(CAST(shortwave_radiation > 15 AS INT)) / count(*) * 100 AS percentage_above_15_MJ
    FROM weather GROUP BY month
),
hottest AS (
    SELECT year, month, avg_max_temp FROM months
    ORDER BY avg_max_temp DESC NULLS LAST, year, month LIMIT 3
),
hot_rows AS (
    SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS place
    FROM weather JOIN hottest USING (year, month)
),
positional_weeks AS (
    SELECT year, month, CAST(ceil(place % 28 / 7) + 1 AS BIGINT) AS week,
           max(temperature_2m_max) AS weekly_max_temperature
    FROM hot_rows GROUP BY ALL
)"""

DISTRICT_MONTHLY_STATS = f"""{WITH_REPORTS}
SELECT *,
       district || ' had a total precipitation of ' || printf('%.2f', total_precipitation)
       || ' hours with a mean temperature of ' || printf('%.2f', mean_temperature)
       || ' for the ' || {_MONTH_ORDINAL} || ' month in ' || year AS sentence
FROM district_stats
"""

MONTHLY_NETWORK_RANKING = f"""{WITH_REPORTS}
SELECT *,
       CASE WHEN total_precipitation IS NOT NULL THEN CAST(1 + (
           SELECT count(*) FROM months o WHERE o.total_precipitation > m.total_precipitation
       ) AS INT) END AS wet_rank,
       CASE WHEN avg_max_temp IS NOT NULL THEN CAST(1 + (
           SELECT count(*) FROM months o WHERE o.avg_max_temp > m.avg_max_temp
       ) AS INT) END AS heat_rank
FROM months m
"""

HOTTEST_MONTH_OBSERVATIONS = f"""{WITH_REPORTS}
SELECT row_no, district, year, month, temperature_2m_max, avg_max_temp FROM hot_rows
"""
