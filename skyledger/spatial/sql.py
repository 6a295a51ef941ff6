"""Brute-force DuckDB reference queries for testing the spatial analyses on small tables."""

from skyledger.weather.sql import WITH_TABLES, distance_km, to_micros

_WITH_DISTANCES = f"""{WITH_TABLES},
distances AS MATERIALIZED (
    SELECT a.location_id, b.location_id AS neighbour_id, {distance_km("a", "b")} AS km
    FROM sites a, sites b
)"""

NEAREST_LOCATIONS = f"""{_WITH_DISTANCES}
SELECT location_id,
       CAST(row_number() OVER (
           PARTITION BY location_id ORDER BY round(km * 1000), neighbour_id) AS INT) AS place,
       neighbour_id, CAST(round(km * 1000) AS BIGINT) AS distance_m
FROM distances WHERE location_id <> neighbour_id QUALIFY place <= 3
"""

LOCATION_CLUSTERS = f"""{_WITH_DISTANCES},
reached AS (
    SELECT location_id AS origin, location_id FROM sites
    UNION
    SELECT origin, neighbour_id FROM reached JOIN distances USING (location_id) WHERE km <= 20
)
SELECT origin AS location_id, min(r.location_id) AS cluster_id, count(*) AS cluster_size
FROM reached r GROUP BY origin
"""

RAIN_SYSTEMS = f"""{_WITH_DISTANCES},
members AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY obs_date, location_id) AS node,
           location_id, obs_date, precipitation_hours
    FROM location_days SEMI JOIN sites USING (location_id) WHERE precipitation_hours >= 12
),
links AS MATERIALIZED (
    SELECT a.node, b.node AS other
    FROM (SELECT *, obs_date + unnest([-1, 0, 1]) AS near_date FROM members) a
    JOIN distances d USING (location_id)
    JOIN members b ON b.location_id = d.neighbour_id AND b.obs_date = a.near_date
    WHERE km <= 50
),
reached AS (
    SELECT node AS origin, node FROM links GROUP BY node HAVING node = min(other)
    UNION
    SELECT origin, other FROM reached JOIN links USING (node) WHERE other > origin
),
systems AS (SELECT node, min(origin) AS origin FROM reached GROUP BY node)
SELECT min(obs_date) AS start_date, arg_min(location_id, node) AS first_location,
       max(obs_date) AS end_date, count(*) AS location_days,
       count(DISTINCT location_id) AS location_count,
       sum(precipitation_hours) AS total_precipitation
FROM members JOIN systems USING (node) GROUP BY origin
"""

NEIGHBOUR_OUTLIERS = f"""{_WITH_DISTANCES},
levels AS (
    SELECT location_id, obs_date,
           CAST({to_micros("temperature_2m_mean")} + 6500::HUGEINT * elevation AS DOUBLE) AS level
    FROM location_days JOIN sites USING (location_id) WHERE level IS NOT NULL
)
SELECT a.location_id, a.obs_date, a.level / 1e6 AS sea_level_temperature,
       CAST(count(*) AS INT) AS neighbour_count, median(b.level) / 1e6 AS neighbour_median
FROM levels a JOIN distances d USING (location_id)
JOIN levels b ON b.location_id = d.neighbour_id AND b.obs_date = a.obs_date
WHERE km <= 50 AND a.location_id <> b.location_id
GROUP BY a.location_id, a.obs_date, a.level
HAVING count(*) >= 3 AND abs(a.level - median(b.level)) > 3e6
"""

NEIGHBOUR_CORRELATION = f"""{_WITH_DISTANCES},
rain AS (
    SELECT location_id, obs_date, precipitation_hours AS amount
    FROM location_days WHERE precipitation_hours IS NOT NULL
)
SELECT a.location_id AS location_a, b.location_id AS location_b,
       CAST(count(*) AS INT) AS shared_days,
       CASE WHEN min(a.amount) < max(a.amount) AND min(b.amount) < max(b.amount)
            THEN corr(a.amount, b.amount) END AS correlation,
       avg(abs(a.amount - b.amount)) AS mean_abs_difference
FROM rain a JOIN distances d USING (location_id)
JOIN rain b ON b.location_id = d.neighbour_id AND b.obs_date = a.obs_date
WHERE km <= 50 AND d.location_id < d.neighbour_id GROUP BY 1, 2 HAVING count(*) >= 30
"""

GRIDDED_MONTHLY_TEMPERATURE = f"""{WITH_TABLES},
parallels AS (
    SELECT location_id, (round(latitude * 4) + unnest(range(-3, 4))) / 4 AS latitude FROM sites
),
points AS (
    SELECT *, unnest(range(-720, 720)) / 4 AS longitude FROM parallels WHERE abs(latitude) <= 90
),
near AS (
    SELECT p.*, {distance_km("p", "s")} AS km
    FROM points p JOIN sites s USING (location_id) WHERE km <= 50
)
SELECT latitude, longitude, year, month, CAST(count(*) AS INT) AS site_count,
       sum(mean_temperature / greatest(km, 1) ^ 2) / sum(1 / greatest(km, 1) ^ 2) AS temperature
FROM near JOIN location_months USING (location_id) GROUP BY ALL
"""

ELEVATION_LAPSE_RATE = f"""{WITH_TABLES}
SELECT year, month, count(*) AS location_count,
       regr_slope(mean_temperature, elevation / 1000) AS degrees_per_km,
       regr_intercept(mean_temperature, elevation / 1000) AS sea_level_temperature
FROM location_months JOIN current_locations USING (location_id) WHERE elevation IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT elevation) >= 3
"""
