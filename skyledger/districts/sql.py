"""DuckDB reference queries for the district tables, used to verify results in tests."""

from itertools import combinations

from skyledger.districts.summaries import MONTH_NAMES
from skyledger.schemas import MEASURES
from skyledger.weather.sql import WITH_TABLES, exact_avg, exact_sum

DISTRICT_WETTEST_MONTH = f"""{WITH_TABLES},
months AS (
    SELECT district, year, month, {exact_sum("precipitation_hours")} AS total_precipitation
    FROM dated_weather GROUP BY ALL
),
wettest AS (
    SELECT * FROM months WHERE total_precipitation > 0
    QUALIFY row_number() OVER (
        PARTITION BY district ORDER BY total_precipitation DESC, year || '-' || month) = 1
)
SELECT *, (SELECT max(total_precipitation) FROM months m WHERE m.district = w.district
           AND (m.year <> w.year OR m.month <> w.month)) AS runner_up_total
FROM wettest w
"""

DISTRICT_HOTTEST_WEEKS = f"""{WITH_TABLES},
measured AS (SELECT * FROM dated_weather WHERE temperature_2m_max IS NOT NULL),
ranked AS (
    SELECT district, year, month, CAST(row_number() OVER (
        PARTITION BY district ORDER BY {exact_avg("temperature_2m_max")} DESC, year, month
    ) AS INT) AS month_rank
    FROM measured GROUP BY district, year, month
)
SELECT district, year, month, CAST((day(obs_date) + 6) // 7 AS INT) AS week, month_rank,
       max(temperature_2m_max) AS weekly_max_temperature
FROM measured JOIN ranked USING (district, year, month) WHERE month_rank <= 3 GROUP BY ALL
"""

DISTRICT_YEARLY_LEADERS = f"""{WITH_TABLES},
years AS (
    SELECT district, year, {exact_sum("precipitation_hours")} AS rain,
           {exact_avg("temperature_2m_max")} AS heat
    FROM dated_weather GROUP BY ALL
),
lists AS (
    SELECT year, 'wettest' AS category, district, rain AS figure, -rain AS sort_key FROM years
    UNION ALL SELECT year, 'hottest', district, heat, -heat FROM years
    UNION ALL SELECT year, 'coolest', district, heat, heat FROM years
)
SELECT year, category,
       CAST(row_number() OVER (PARTITION BY year, category ORDER BY sort_key, district) AS INT)
           AS place,
       district, figure
FROM lists WHERE figure IS NOT NULL QUALIFY place <= 5
"""

EXTREME_WEATHER_DAYS = f"""{WITH_TABLES},
flagged AS (
    SELECT *, precipitation_hours >= 12 AND wind_speed_max >= 30 AS extreme FROM dated_weather
)
SELECT district, year, CAST(count(DISTINCT obs_date) AS INT) AS days_observed,
       CAST(count(DISTINCT obs_date) FILTER (extreme) AS INT) AS extreme_days,
       min(obs_date) FILTER (extreme) AS first_extreme_day
FROM flagged GROUP BY ALL
"""

DISTRICT_RADIATION_EXCEEDANCE = f"""{WITH_TABLES}
SELECT district, month, threshold, count(*) AS row_count,
       sum(CAST(shortwave_radiation > threshold AS INT)) / count(*) * 100 AS percentage_above
FROM (SELECT *, unnest([5, 10, 15, 20, 25]) AS threshold FROM dated_weather) GROUP BY ALL
"""

SEASONAL_EVAPOTRANSPIRATION = f"""{WITH_TABLES}
SELECT district, CASE WHEN month <= 3 THEN year - 1 ELSE year END AS season_year,
       CASE WHEN month BETWEEN 4 AND 8 THEN 'apr_aug' ELSE 'sep_mar' END AS season,
       count(evapotranspiration) AS value_count,
       avg(evapotranspiration) AS mean_evapotranspiration
FROM dated_weather GROUP BY ALL
"""

HOT_MONTH_SHARE = f"""{WITH_TABLES},
months AS (
    SELECT district, year, month, {exact_avg("temperature_2m_mean")} > 30 AS hot
    FROM dated_weather WHERE temperature_2m_mean IS NOT NULL GROUP BY ALL
)
SELECT district, year, CAST(count(*) AS INT) AS months_observed,
       CAST(count(*) FILTER (hot) AS INT) AS hot_months,
       count(*) FILTER (hot) / count(*) * 100 AS hot_percentage
FROM months GROUP BY ALL
"""

_MONTH_COLUMNS = ", ".join(
    f"sum(precipitation_hours) FILTER (month = {number}) AS hours_{name}"
    for number, name in enumerate(MONTH_NAMES, start=1)
)

PRECIPITATION_MONTH_MATRIX = f"""{WITH_TABLES}
SELECT district, year, {_MONTH_COLUMNS}, sum(precipitation_hours) AS hours_year
FROM dated_weather WHERE year >= 2015 GROUP BY district, year
"""

DASHBOARD_CUBE = f"""{WITH_TABLES}
SELECT district, year, month, count(*) AS row_count,
       count(DISTINCT location_id) AS location_count,
       sum(precipitation_hours) AS total_precipitation,
       avg(temperature_2m_mean) AS mean_temperature, max(temperature_2m_max) AS max_temperature,
       avg(sunshine_duration / 3600) AS mean_sunshine_hours, max(wind_speed_max) AS max_wind
FROM dated_weather GROUP BY CUBE (district, year, month) HAVING count(*) > 0
"""

MEASURE_CORRELATIONS = WITH_TABLES + " UNION ALL ".join(f"""
    SELECT district, '{a}' AS measure_a, '{b}' AS measure_b,
           count(*) FILTER ({a} IS NOT NULL AND {b} IS NOT NULL) AS pair_count,
           CASE WHEN pair_count >= 3 AND count(DISTINCT {a}) FILTER ({b} IS NOT NULL) > 1
                                     AND count(DISTINCT {b}) FILTER ({a} IS NOT NULL) > 1
                THEN corr({a}, {b}) END AS correlation
    FROM dated_weather GROUP BY district
    """ for a, b in combinations(sorted(MEASURES), 2))

LOW_EVAPOTRANSPIRATION_CONDITIONS = f"""{WITH_TABLES},
usable AS (
    SELECT * FROM dated_weather
    WHERE evapotranspiration >= 0 AND precipitation_hours >= 0
      AND sunshine_duration >= 0 AND wind_speed_max >= 0
),
thresholds AS (
    SELECT district, month,
           list(evapotranspiration ORDER BY evapotranspiration)[(count(*) + 9) // 10] AS threshold
    FROM usable GROUP BY district, month
)
SELECT district, month, threshold, count(*) AS low_rows,
       avg(precipitation_hours) AS mean_precipitation_hours,
       avg(sunshine_duration / 3600) AS mean_sunshine_hours, avg(wind_speed_max) AS mean_wind_speed
FROM usable JOIN thresholds USING (district, month)
WHERE evapotranspiration <= threshold GROUP BY ALL
"""

DISTRICT_WIND_ROSE = f"""{WITH_TABLES}
SELECT district,
       ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][(wind_direction + 22) // 45 + 1] AS sector,
       count(*) AS row_count, avg(wind_speed_max) AS mean_wind_speed,
       max(wind_gusts_max) AS max_gust,
       count(*) / sum(count(*)) OVER (PARTITION BY district) * 100 AS percentage
FROM dated_weather WHERE wind_direction BETWEEN 0 AND 360 AND wind_speed_max >= 0 GROUP BY 1, 2
"""
