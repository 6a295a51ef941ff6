"""DuckDB SQL reference implementations of the data quality reports, used in tests."""

from skyledger.weather.sql import MEASURE_LIST, WITH_TABLES, parse_date

LOCATION_LOOKUP = f"""{WITH_TABLES}
SELECT c.location_id, c.city_name, c.latitude, c.longitude, c.elevation, count(*) AS listings,
       arg_max(l.city_name, l.row_no)
           FILTER (l.city_name IS NOT NULL AND l.city_name IS DISTINCT FROM c.city_name)
           AS previous_name
FROM current_locations c JOIN locations l USING (location_id) GROUP BY 1, 2, 3, 4, 5
"""

LOCATION_MATCH_AUDIT = f"""{WITH_TABLES}
SELECT coalesce(o.location_id, c.location_id) AS location_id, c.city_name AS district,
       count(o.row_no) AS observation_rows,
       CASE WHEN count(c.row_no) = 0 THEN 'unlisted' WHEN count(o.row_no) = 0 THEN 'silent'
            WHEN c.city_name IS NULL THEN 'unnamed' ELSE 'matched' END AS status
FROM observations o FULL JOIN current_locations c ON o.location_id = c.location_id GROUP BY 1, 2
"""

OBSERVATION_VALIDATION = f"""{WITH_TABLES},
tested AS (
    SELECT row_no, r.location_id,
           NOT EXISTS (SELECT 1 FROM locations l WHERE l.location_id = r.location_id)
               AS unlisted_location,
           obs_date IS NULL AS bad_date,
           list_count([{MEASURE_LIST}]) < 7 AS missing_measure,
           temperature_2m_min NOT BETWEEN -90 AND 60 OR temperature_2m_mean NOT BETWEEN -90 AND 60
               OR temperature_2m_max NOT BETWEEN -90 AND 60 AS temperature_range,
           temperature_2m_min > temperature_2m_mean OR temperature_2m_mean > temperature_2m_max
               OR temperature_2m_min > temperature_2m_max AS temperature_order,
           precipitation_hours < 0 OR precipitation_hours > 24 AS hours_range,
           evapotranspiration < 0 OR shortwave_radiation < 0 OR sunshine_duration < 0
               OR wind_speed_max < 0 AS negative_measure,
           sunshine_duration > daylight_duration AS sunshine_over_daylight
    FROM readings r
)
SELECT row_no, rule, location_id
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (row_no, location_id)) INTO NAME rule VALUE broken)
WHERE broken
"""

MEASURE_PROFILE = f"""{WITH_TABLES}
SELECT district, measure, count(reading) AS value_count, count(*) - count(reading) AS null_count,
       min(reading) AS min_value, max(reading) AS max_value, avg(reading) AS mean_value,
       median(reading) AS median_value, stddev_samp(reading) AS std_dev
FROM dated_weather UNPIVOT INCLUDE NULLS (reading FOR measure IN ({MEASURE_LIST})) GROUP BY ALL
"""

REPORTING_GAPS = f"""{WITH_TABLES},
steps AS (
    SELECT location_id, obs_date,
           lag(obs_date) OVER (PARTITION BY location_id ORDER BY obs_date) AS earlier
    FROM location_days
)
SELECT location_id, earlier + 1 AS gap_start, obs_date - 1 AS gap_end,
       CAST(obs_date - earlier - 1 AS INT) AS missing_days
FROM steps WHERE obs_date - earlier > 1
"""

MONTHLY_COMPLETENESS = f"""{WITH_TABLES},
spans AS (
    SELECT location_id, unnest(generate_series(
        date_trunc('month', min(obs_date)), max(obs_date), INTERVAL 1 MONTH)) AS first_day
    FROM location_days GROUP BY location_id
),
calendar AS (
    SELECT location_id, CAST(year(first_day) AS INT) AS year,
           CAST(month(first_day) AS INT) AS month,
           CAST(day(last_day(first_day)) AS INT) AS days_in_month
    FROM spans
)
SELECT location_id, year, month, days_in_month, CAST(count(obs_date) AS INT) AS days_reported,
       CAST(count(*) FILTER (list_count([{MEASURE_LIST}]) = 7) AS INT) AS days_complete,
       days_complete / days_in_month * 100 AS complete_percentage
FROM calendar LEFT JOIN location_days USING (location_id, year, month) GROUP BY 1, 2, 3, 4
"""

STUCK_SENSOR_RUNS = f"""{WITH_TABLES},
numbered AS (
    SELECT location_id, measure, reading, obs_date, obs_date - CAST(row_number() OVER (
        PARTITION BY location_id, measure, reading ORDER BY obs_date) AS INT) AS run
    FROM location_days UNPIVOT (reading FOR measure IN (
        temperature_2m_mean, temperature_2m_max, shortwave_radiation, wind_speed_max))
)
SELECT location_id, measure, min(obs_date) AS start_date, max(obs_date) AS end_date,
       CAST(count(*) AS INT) AS run_days, reading
FROM numbered GROUP BY location_id, measure, reading, run HAVING count(*) >= 5
"""

TEMPERATURE_GAP_FILL = f"""{WITH_TABLES},
holes AS (
    SELECT location_id, obs_date, temperature_2m_mean AS opening,
           lead(temperature_2m_mean) OVER w AS closing,
           CAST(lead(obs_date) OVER w - obs_date - 1 AS INT) AS hole_days
    FROM location_days WHERE temperature_2m_mean IS NOT NULL
    WINDOW w AS (PARTITION BY location_id ORDER BY obs_date)
),
steps AS (
    SELECT *, CAST(unnest(generate_series(1, hole_days)) AS INT) AS step
    FROM holes WHERE hole_days BETWEEN 1 AND 7
)
SELECT location_id, obs_date + step AS obs_date, hole_days,
       (opening * (hole_days + 1 - step) + closing * step) / (hole_days + 1) AS filled_temperature
FROM steps
"""

OBSERVATION_REPAIR = rf"""{WITH_TABLES},
respelt AS (
    SELECT *,
           regexp_replace(regexp_replace(trim(location_id, ' '), '\.0$', ''), '^0+([0-9])', '\1')
               AS tidy_id,
           CASE WHEN date LIKE '____-__-__' THEN concat_ws('/', date[6:7], date[9:10], date[1:4])
                ELSE regexp_replace(regexp_replace(date, ' [0-9:]+$', ''),
                                    '^(1[3-9]|2[0-9]|3[01])/([0-9]+)', '\2/\1') END AS tidy_date,
           least(temperature_2m_min, temperature_2m_max) AS low,
           greatest(temperature_2m_min, temperature_2m_max) AS high,
           round((temperature_2m_mean - 32) * 5 / 9, 2) AS celsius
    FROM readings
)
SELECT row_no, 'location_id' AS column_name, location_id AS old_value, tidy_id AS new_value
FROM respelt ANTI JOIN locations USING (location_id)
WHERE tidy_id IN (SELECT location_id FROM locations)
UNION ALL
SELECT row_no, 'date', date, tidy_date
FROM respelt WHERE obs_date IS NULL AND {parse_date("tidy_date")} IS NOT NULL
UNION ALL
SELECT row_no, unnest(['temperature_2m_min', 'temperature_2m_max']),
       unnest([high, low])::VARCHAR, unnest([low, high])::VARCHAR
FROM respelt WHERE temperature_2m_min > temperature_2m_max
UNION ALL
SELECT row_no, 'temperature_2m_mean', temperature_2m_mean::VARCHAR, celsius::VARCHAR
FROM respelt
WHERE temperature_2m_min + temperature_2m_max IS NOT NULL
  AND temperature_2m_mean > high AND celsius BETWEEN low AND high
UNION ALL
SELECT row_no, measure, '-1.0', NULL
FROM readings UNPIVOT (amount FOR measure IN (
    evapotranspiration, shortwave_radiation, sunshine_duration, wind_speed_max))
WHERE amount = -1
"""

LOCATION_METADATA_AUDIT = f"""{WITH_TABLES},
tested AS (
    SELECT location_id, city_name IS NULL AS no_name, elevation IS NULL AS no_elevation,
           abs(latitude) > 90 AND abs(latitude) <= 180 AND abs(longitude) <= 90 AS swapped_position,
           swapped_position IS NOT TRUE AND location_id NOT IN (SELECT location_id FROM sites)
               AS no_position
    FROM current_locations
)
SELECT location_id, problem
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE location_id) INTO NAME problem VALUE holds) WHERE holds
UNION
SELECT location_id, 'clock_mismatch' FROM sites s JOIN current_locations USING (location_id)
WHERE cos(radians(utc_offset_seconds / 240 - s.longitude)) < cos(radians(4 * 15))
UNION
SELECT a.location_id, 'name_variant' FROM districts a JOIN districts b
  ON lower(trim(a.district, ' ')) = lower(trim(b.district, ' ')) AND a.district <> b.district
UNION
SELECT a.location_id, 'shared_position' FROM sites a JOIN sites b USING (latitude)
WHERE a.location_id <> b.location_id
  AND (abs(latitude) = 90 OR abs(a.longitude - b.longitude) IN (0, 360))
"""

REPORTING_TIMELINESS = f"""{WITH_TABLES},
delays AS (
    SELECT city_name AS district, year, month,
           CAST(floor(epoch_us(min(sent_at)) / 1e6) - epoch(obs_date + 1) AS BIGINT)
               + utc_offset_seconds AS delay
    FROM messages JOIN current_locations USING (location_id)
    WHERE kind = 'report' AND obs_date IS NOT NULL
      AND city_name IS NOT NULL AND utc_offset_seconds IS NOT NULL
    GROUP BY location_id, obs_date, city_name, utc_offset_seconds, year, month
)
SELECT district, year, month, count(*) AS reported_days,
       count(*) FILTER (delay > 86400) AS late_days,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_seconds,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay_seconds,
       max(delay) AS max_delay_seconds
FROM delays GROUP BY district, year, month
"""
