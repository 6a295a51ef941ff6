"""DuckDB reference queries for the climate statistics, used to verify results in tests."""

from skyledger.weather.sql import WITH_TABLES, exact_avg, to_micros

MONTHLY_ANOMALIES = f"""{WITH_TABLES},
means AS (
    SELECT district, year, month, avg(temperature_2m_mean) AS mean_temperature
    FROM dated_weather WHERE temperature_2m_mean IS NOT NULL GROUP BY ALL
),
normals AS (
    SELECT district, month, avg(mean_temperature) AS normal_temperature,
           CAST(count(*) AS INT) AS normal_years
    FROM means GROUP BY ALL
)
SELECT m.*, normal_temperature, normal_years, m.mean_temperature - normal_temperature AS anomaly,
       m.mean_temperature - p.mean_temperature AS yearly_change
FROM means m JOIN normals USING (district, month)
LEFT JOIN means p ON p.district = m.district AND p.month = m.month AND p.year = m.year - 1
"""

WARMING_TREND = f"""{WITH_TABLES},
means AS (
    SELECT district, year, month, {exact_avg("temperature_2m_mean")} AS mean
    FROM dated_weather WHERE temperature_2m_mean IS NOT NULL GROUP BY ALL
),
slopes AS (
    SELECT district, (b.mean - a.mean) / (b.year - a.year) AS slope
    FROM means a JOIN means b USING (district, month) WHERE a.year < b.year
)
SELECT district, count(*) AS pair_count, count(*) FILTER (slope > 0) AS rising_pairs,
       count(*) FILTER (slope < 0) AS falling_pairs, 10 * median(slope) AS degrees_per_decade
FROM slopes GROUP BY ALL
"""

HEAT_WAVES = f"""{WITH_TABLES},
thresholds AS (
    SELECT location_id,
           list(temperature_2m_max ORDER BY temperature_2m_max)[(9 * count(*) + 9) // 10]
               AS threshold
    FROM location_days WHERE temperature_2m_max IS NOT NULL GROUP BY location_id
),
hot AS (
    SELECT *, obs_date - CAST(row_number() OVER (
        PARTITION BY location_id ORDER BY obs_date) AS INT) AS run
    FROM location_days JOIN thresholds USING (location_id) WHERE temperature_2m_max > threshold
)
SELECT location_id, min(obs_date) AS start_date, max(obs_date) AS end_date,
       CAST(count(*) AS INT) AS wave_days, max(temperature_2m_max) AS peak_temperature, threshold
FROM hot GROUP BY location_id, threshold, run HAVING count(*) >= 3
"""

RECORD_HIGHS = f"""{WITH_TABLES}
SELECT location_id, obs_date, temperature_2m_max,
       max(temperature_2m_max) OVER history AS previous_record,
       (min({{'cold': -temperature_2m_max, 'day': obs_date}}) OVER history).day AS previous_date
FROM location_days WHERE temperature_2m_max IS NOT NULL
WINDOW history AS (
    PARTITION BY location_id, month ORDER BY obs_date
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER history >= 30 AND temperature_2m_max > previous_record
"""

GROWING_DEGREE_DAYS = f"""{WITH_TABLES}
SELECT location_id, obs_date, greatest(temperature_2m_mean - 10, 0) AS degree_days,
       sum(degree_days) OVER so_far AS cumulative_degree_days,
       CAST(count(*) OVER so_far AS INT) AS days_counted
FROM location_days WHERE temperature_2m_mean IS NOT NULL
WINDOW so_far AS (PARTITION BY location_id, year ORDER BY obs_date)
"""

ROLLING_30_DAY_WEATHER = f"""{WITH_TABLES}
SELECT location_id, obs_date, CAST(count(*) OVER span AS INT) AS days_present,
       sum(precipitation_hours) OVER span AS total_precipitation,
       avg(temperature_2m_mean) OVER span AS mean_temperature,
       max(temperature_2m_max) OVER span AS max_temperature
FROM location_days
WINDOW span AS (
    PARTITION BY location_id ORDER BY obs_date
    RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""

ANNUAL_RAINFALL_INDICES = f"""{WITH_TABLES},
valid AS (
    SELECT location_id, year, obs_date, precipitation_sum AS mm, precipitation_sum >= 1 AS wet
    FROM location_days WHERE precipitation_sum >= 0
),
marked AS (
    SELECT *, CASE WHEN count(*) OVER five = 5 THEN sum(mm) OVER five END AS five_days,
           obs_date - CAST(row_number() OVER (
               PARTITION BY location_id, year, wet ORDER BY obs_date) AS INT) AS run
    FROM valid
    WINDOW five AS (
        PARTITION BY location_id, year ORDER BY obs_date
        RANGE BETWEEN INTERVAL 4 DAYS PRECEDING AND CURRENT ROW)
),
spells AS (SELECT *, count(*) OVER (PARTITION BY location_id, year, wet, run) AS spell FROM marked)
SELECT location_id, year, CAST(count(*) AS INT) AS valid_days,
       CAST(count(*) FILTER (wet) AS INT) AS wet_days, sum(mm) AS total_mm,
       max(mm) AS max_1_day_mm, max(five_days) AS max_5_day_mm,
       CAST(coalesce(max(spell) FILTER (NOT wet), 0) AS INT) AS longest_dry_spell,
       CAST(coalesce(max(spell) FILTER (wet), 0) AS INT) AS longest_wet_spell
FROM spells GROUP BY location_id, year
"""

RAINFALL_RETURN_LEVELS = f"""{WITH_TABLES},
maxima AS (
    SELECT location_id, year, max(precipitation_sum) AS mm
    FROM location_days WHERE precipitation_sum >= 0 GROUP BY ALL HAVING count(*) >= 300
)
SELECT location_id, t AS return_years, CAST(count(*) AS INT) AS years_used,
       avg(mm) - stddev_samp(mm) * sqrt(6) / pi() * (0.5772156649 + ln(ln(t / (t - 1))))
           AS level_mm
FROM (SELECT *, unnest([2, 10, 50]) AS t FROM maxima) GROUP BY location_id, t HAVING count(*) >= 4
"""

ANALOGUE_DAYS = f"""{WITH_TABLES},
rain AS MATERIALIZED (
    SELECT location_id, obs_date, precipitation_hours AS hours,
           count(*) OVER (PARTITION BY obs_date) AS located
    FROM location_days WHERE precipitation_hours IS NOT NULL
),
compared AS (
    SELECT a.obs_date, b.obs_date AS analogue_date, count(*) AS shared_locations,
           round(sqrt(avg(pow(a.hours - b.hours, 2))), 6) AS distance_hours
    FROM rain a JOIN rain b ON a.location_id = b.location_id AND b.obs_date <= a.obs_date - 30
    GROUP BY a.obs_date, b.obs_date HAVING 2 * count(*) >= max(a.located)
)
SELECT obs_date,
       CAST(row_number() OVER (
           PARTITION BY obs_date ORDER BY distance_hours, analogue_date DESC) AS INT) AS place,
       analogue_date, shared_locations, distance_hours
FROM compared QUALIFY place <= 5
"""

_WITH_BALANCES = f"""{WITH_TABLES},
balances AS MATERIALIZED (
    SELECT location_id, year, month,
           row_number() OVER (PARTITION BY location_id ORDER BY obs_date) AS turn,
           {to_micros("precipitation_sum")} - {to_micros("evapotranspiration")} AS balance
    FROM location_days WHERE precipitation_sum >= 0 AND evapotranspiration >= 0
)"""

DROUGHT_INDEX = f"""{_WITH_BALANCES},
months AS (
    SELECT location_id, year, month, sum(balance) AS balance, count(*) AS days
    FROM balances GROUP BY ALL HAVING count(*) >= 20
),
seasons AS (
    SELECT location_id, m.year, m.month, sum(p.balance) AS balance, sum(p.days) AS days
    FROM months m JOIN months p USING (location_id)
    WHERE (m.year - p.year) * 12 + m.month - p.month BETWEEN 0 AND 2
    GROUP BY ALL HAVING count(*) = 3
)
SELECT location_id, s.year, month, s.balance / (s.days * 1e6) AS mean_balance,
       CAST(count(*) AS INT) AS peer_years,
       50 * avg(1 + sign(s.balance * p.days - p.balance * s.days)) AS balance_percentile
FROM seasons s JOIN seasons p USING (location_id, month) GROUP BY 1, 2, 3, 4 HAVING count(*) >= 4
"""

SOIL_WATER_BALANCE = f"""{_WITH_BALANCES},
account AS (
    SELECT location_id, year, month, turn, 100000000 + balance AS level
    FROM balances WHERE turn = 1
    UNION ALL
    SELECT b.location_id, b.year, b.month, b.turn,
           least(greatest(a.level, 0), 100000000) + b.balance
    FROM account a JOIN balances b ON b.location_id = a.location_id AND b.turn = a.turn + 1
)
SELECT location_id, year, month, CAST(count(*) AS INT) AS days_used,
       sum(greatest(level - 100000000, 0)) / 1e6 AS runoff_mm,
       sum(greatest(-level, 0)) / 1e6 AS deficit_mm,
       least(greatest(arg_max(level, turn), 0), 100000000) / 1e6 AS end_store_mm
FROM account GROUP BY ALL
"""
