"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is one statement over the input tables registered as views under their
own names (party_records, locations, source_lines). The statements restate the
rules of the jobs independently of the Spark code: lenient number parsing with
anchored patterns, decimal cell indexes, exact means from integer tenths, and
Spark-style half-up rounding of doubles (through their shortest decimal text).
Tests compare each job with its statement.
"""

from __future__ import annotations


def _round(x: str, d: int) -> str:
    """Half-up rounding of a double as Spark does it: on its shortest decimal text."""
    return f"CAST(ROUND(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,20)), {d}) AS DOUBLE)"


def _lenient_int(x: str) -> str:
    return (
        f"TRY_CAST(NULLIF(regexp_extract(trim({x}), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER)"
    )


def _decimal_text(x: str) -> str:
    return f"CASE WHEN regexp_matches(trim({x}), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN trim({x}) END"


def _count(label: str) -> str:
    return f"COALESCE(TRY_CAST(NULLIF(regexp_extract(casualties, '{label}([0-9]+)', 1), '') AS INTEGER), 0)"


def _typed(cells_per_degree: int) -> str:
    digits = len(str(cells_per_degree)) - 1
    return f"""
typed AS (
  SELECT r.*,
    {_decimal_text('r.lat')} AS lat_t,
    {_decimal_text('r.lng')} AS lng_t,
    TRY_CAST({_decimal_text('r.lat')} AS DOUBLE) AS lat_d,
    TRY_CAST({_decimal_text('r.lng')} AS DOUBLE) AS lng_d,
    CASE WHEN regexp_matches(substring(r.time_hhmmss, 1, 2), '^[0-9]+$')
         THEN TRY_CAST(substring(r.time_hhmmss, 1, 2) AS INTEGER) END AS hour,
    {_lenient_int('r.month')} AS month_i,
    {_lenient_int('r.speed_limit')} AS speed_i,
    {_lenient_int('r.party_age')} AS age_i,
    {_count('死亡')} AS deaths,
    {_count('受傷')} AS injuries,
    COALESCE(regexp_matches(r.casualties, '死亡[0-9]') AND regexp_matches(r.casualties, '受傷[0-9]'), false)
      AS casualties_parsed,
    regexp_extract(r.police_unit, '^(.{{2,3}}[縣市])', 1) AS city,
    CAST(ROUND(TRY_CAST({_decimal_text('r.lat')} AS DECIMAL(38,18)), {digits}) * {cells_per_degree} AS BIGINT)
      AS lat_idx,
    CAST(ROUND(TRY_CAST({_decimal_text('r.lng')} AS DECIMAL(38,18)), {digits}) * {cells_per_degree} AS BIGINT)
      AS lng_idx
  FROM party_records r
),
flags AS (
  SELECT *,
    (lat_t IS NOT NULL AND lng_t IS NOT NULL) AS coords_parse,
    COALESCE(lat_t IS NOT NULL AND lng_t IS NOT NULL
      AND lat_d BETWEEN 21.5 AND 26.5 AND lng_d BETWEEN 119.0 AND 122.5, false) AS in_box,
    COALESCE(party_seq = '1', false) AS first_party
  FROM typed
),
acc AS (
  SELECT record_id, lat_d AS lat, lng_d AS lng, hour, month_i AS month, speed_i AS speed_limit,
         deaths, injuries, severity, weather, road_type, cause, police_unit, city, lat_idx, lng_idx,
         party_type, loaded_at, occur_date
  FROM flags WHERE in_box AND first_party
)"""


ACCIDENTS_CTE = "WITH" + _typed(100)
FINE_ACCIDENTS_CTE = "WITH" + _typed(1000)

_SCORE = f"""CASE WHEN mx > 0 THEN LEAST(100.0, {_round('risk_score_raw / mx * 100.0', 1)}) ELSE 0.0 END"""
_LEVEL = "CASE WHEN {s} >= 70 THEN 'HIGH' WHEN {s} >= 40 THEN 'MEDIUM' ELSE 'LOW' END"

GRID_CTES = f"""
cells AS (
  SELECT lat_idx, lng_idx,
    count(*) AS total_accidents,
    CAST(SUM(deaths) AS BIGINT) AS total_deaths,
    CAST(SUM(injuries) AS BIGINT) AS total_injuries,
    count(*) FILTER (WHERE severity = 'A1') AS a1_fatal_count,
    count(*) FILTER (WHERE severity = 'A2') AS a2_injury_count,
    count(*) FILTER (WHERE hour >= 6 AND hour < 12) AS morning_count,
    count(*) FILTER (WHERE hour >= 12 AND hour < 18) AS afternoon_count,
    count(*) FILTER (WHERE hour >= 18 AND hour < 24) AS evening_count,
    count(*) FILTER (WHERE hour >= 0 AND hour < 6) AS night_count,
    count(*) FILTER (WHERE weather = '雨') AS rainy_count,
    count(*) FILTER (WHERE road_type = '交岔路') AS intersection_count,
    MIN(cause) AS sample_cause,
    AVG(speed_limit) AS avg_speed_limit,
    array_to_string(list_sort(list_distinct(list(month))), ',') AS active_months_str
  FROM acc GROUP BY lat_idx, lng_idx
),
raw_cells AS (
  SELECT *, CAST(total_deaths * 10 + total_injuries * 3 + total_accidents AS BIGINT) AS risk_score_raw FROM cells
),
scored AS (
  SELECT *, {_SCORE} AS risk_score
  FROM raw_cells, (SELECT MAX(risk_score_raw) AS mx FROM raw_cells)
),
grid_i AS (
  SELECT lat_idx, lng_idx,
    ROUND(lat_idx * CAST(0.01 AS DOUBLE), 6) AS grid_lat,
    ROUND(lng_idx * CAST(0.01 AS DOUBLE), 6) AS grid_lng,
    total_accidents, total_deaths, total_injuries, a1_fatal_count, a2_injury_count,
    morning_count, afternoon_count, evening_count, night_count, rainy_count, intersection_count,
    sample_cause, avg_speed_limit, risk_score_raw, risk_score,
    {_LEVEL.format(s='risk_score')} AS risk_level,
    active_months_str
  FROM scored
),
grid AS (
  SELECT grid_lat, grid_lng, total_accidents, total_deaths, total_injuries, a1_fatal_count,
    a2_injury_count, morning_count, afternoon_count, evening_count, night_count, rainy_count,
    intersection_count, sample_cause, avg_speed_limit, risk_score_raw, risk_score, risk_level,
    active_months_str
  FROM grid_i
)"""

GRID_BASE = ACCIDENTS_CTE + "," + GRID_CTES

RISK_GRID_SQL = GRID_BASE + "\nSELECT * FROM grid"

CLEAN_ACCIDENTS_SQL = (
    ACCIDENTS_CTE
    + """
SELECT DISTINCT record_id, lat, lng, hour, month, speed_limit, deaths, injuries, severity, weather,
  road_type, cause, police_unit, lat_idx, lng_idx FROM acc"""
)

CITY_STATS_SQL = (
    ACCIDENTS_CTE
    + """
SELECT city, count(*) AS total_accidents, CAST(SUM(deaths) AS BIGINT) AS total_deaths,
  CAST(SUM(injuries) AS BIGINT) AS total_injuries, AVG(speed_limit) AS avg_speed_limit
FROM acc WHERE city <> '' GROUP BY city ORDER BY total_accidents DESC, city"""
)

HOURLY_STATS_SQL = (
    ACCIDENTS_CTE
    + """
SELECT hour, count(*) AS accident_count, CAST(SUM(deaths) AS BIGINT) AS deaths,
  CAST(SUM(injuries) AS BIGINT) AS injuries
FROM acc GROUP BY hour ORDER BY hour NULLS FIRST"""
)

CAUSE_STATS_SQL = (
    ACCIDENTS_CTE
    + """
SELECT cause, count(*) AS count, CAST(SUM(deaths) AS BIGINT) AS deaths
FROM acc GROUP BY cause ORDER BY count DESC, cause NULLS LAST LIMIT 30"""
)

RUN_TOTALS_SQL = (
    GRID_BASE
    + """
SELECT (SELECT count(*) FROM party_records) AS raw_rows, (SELECT count(*) FROM acc) AS accidents,
  (SELECT count(*) FROM grid) AS grid_cells, (SELECT CAST(SUM(deaths) AS BIGINT) FROM acc) AS total_deaths,
  (SELECT CAST(SUM(injuries) AS BIGINT) FROM acc) AS total_injuries"""
)

RISKIEST_CELLS_SQL = (
    GRID_BASE
    + """
SELECT grid_lat, grid_lng, total_accidents, total_deaths, total_injuries, risk_score, risk_level
FROM grid ORDER BY risk_score DESC, grid_lat, grid_lng LIMIT 10"""
)

TOP_CITIES_SQL = (
    ACCIDENTS_CTE
    + """,
cs AS (
  SELECT city, count(*) AS total_accidents, CAST(SUM(deaths) AS BIGINT) AS total_deaths,
    CAST(SUM(injuries) AS BIGINT) AS total_injuries, AVG(speed_limit) AS avg_speed_limit
  FROM acc WHERE city <> '' GROUP BY city
)
SELECT CAST(row_number() OVER (ORDER BY total_accidents DESC, city) AS INTEGER) AS rank, *
FROM cs ORDER BY total_accidents DESC, city LIMIT 10"""
)

GRID_CSV_ROUNDTRIP_SQL = (
    GRID_BASE
    + """
SELECT * REPLACE (NULLIF(active_months_str, '') AS active_months_str) FROM grid"""
)

HOTSPOTS_SQL = (
    GRID_BASE
    + f"""
SELECT ROUND(grid_lat, 4) AS grid_lat, ROUND(grid_lng, 4) AS grid_lng, {_round('risk_score', 1)} AS risk_score,
  risk_level, total_accidents, total_deaths, total_injuries, a1_fatal_count, a2_injury_count
FROM grid ORDER BY risk_score DESC, grid_lat, grid_lng LIMIT 20"""
)

DATASET_SUMMARY_SQL = (
    GRID_BASE
    + """
SELECT count(*) AS total_grid_cells, CAST(SUM(total_accidents) AS BIGINT) AS total_accidents,
  CAST(SUM(total_deaths) AS BIGINT) AS total_deaths, CAST(SUM(total_injuries) AS BIGINT) AS total_injuries,
  CAST(SUM(a1_fatal_count) AS BIGINT) AS a1_fatal_accidents,
  CAST(SUM(a2_injury_count) AS BIGINT) AS a2_injury_accidents
FROM grid"""
)


RESULTS_RELOAD_SQL = (
    GRID_BASE
    + """
SELECT 'risk_grid' AS table_name, count(*) AS row_count FROM grid
UNION ALL SELECT 'city_stats', count(DISTINCT city) FROM acc WHERE city <> ''
UNION ALL SELECT 'hourly_stats', count(*) FROM (SELECT DISTINCT hour FROM acc)
UNION ALL SELECT 'cause_stats', LEAST(30, count(*)) FROM (SELECT DISTINCT cause FROM acc)"""
)


def _mean_of_tenths(score: str, n: str, out_decimals: int, where: str = "") -> str:
    shift = 10 ** (out_decimals - 1)
    flt = f" FILTER (WHERE {where})" if where else ""
    t = f"SUM(CAST(ROUND({score} * 10) AS BIGINT)){flt}"
    return f"CASE WHEN {n} > 0 THEN (({t} * {2 * shift} + {n}) // (2 * {n})) / {float(10 ** out_decimals)} END"


RISK_DISTRIBUTION_SQL = (
    GRID_BASE
    + f"""
SELECT count(*) FILTER (WHERE risk_score >= 70) AS high_risk_cells,
  count(*) FILTER (WHERE risk_score >= 40 AND risk_score < 70) AS medium_risk_cells,
  count(*) FILTER (WHERE risk_score < 40) AS low_risk_cells,
  {_mean_of_tenths('risk_score', 'count(risk_score)', 2)} AS avg_risk_score,
  MAX(risk_score) AS max_risk_score
FROM grid"""
)


def _measures_by(keys: str, with_a1: bool = True) -> str:
    a1 = ", count(*) FILTER (WHERE severity = 'A1') AS a1_accidents" if with_a1 else ""
    return (
        ACCIDENTS_CTE
        + f"""
SELECT {keys}, count(*) AS accidents, CAST(SUM(deaths) AS BIGINT) AS deaths,
  CAST(SUM(injuries) AS BIGINT) AS injuries{a1}
FROM acc GROUP BY {keys}"""
    )


MONTHLY_STATS_SQL = _measures_by("month")
SEVERITY_STATS_SQL = _measures_by("severity")
WEATHER_STATS_SQL = _measures_by("weather")
ROAD_TYPE_STATS_SQL = _measures_by("road_type")
SPEED_LIMIT_STATS_SQL = _measures_by("speed_limit")
WEATHER_ROAD_MATRIX_SQL = _measures_by("weather, road_type")

DAYPART_STATS_SQL = (
    ACCIDENTS_CTE
    + """
SELECT CASE WHEN hour >= 0 AND hour < 6 THEN 'night' WHEN hour >= 6 AND hour < 12 THEN 'morning'
            WHEN hour >= 12 AND hour < 18 THEN 'afternoon' WHEN hour >= 18 AND hour < 24 THEN 'evening'
            ELSE 'unknown' END AS daypart,
  count(*) AS accidents, CAST(SUM(deaths) AS BIGINT) AS deaths, CAST(SUM(injuries) AS BIGINT) AS injuries
FROM acc GROUP BY 1"""
)

PARTY_TYPE_STATS_SQL = (
    ACCIDENTS_CTE
    + """
SELECT party_type, count(*) AS parties, count(*) FILTER (WHERE first_party) AS first_parties,
  CAST(COALESCE(SUM(deaths) FILTER (WHERE first_party), 0) AS BIGINT) AS first_party_deaths
FROM flags WHERE in_box GROUP BY party_type"""
)

PARTY_AGE_STATS_SQL = (
    ACCIDENTS_CTE
    + """
SELECT CASE WHEN age_i >= 0 THEN CAST(floor(age_i / 10) * 10 AS INTEGER) END AS age_band,
  count(*) AS parties, count(*) FILTER (WHERE first_party) AS first_parties
FROM flags WHERE in_box GROUP BY 1"""
)

CITY_HOURLY_MATRIX_SQL = (
    ACCIDENTS_CTE
    + """
SELECT city, hour, count(*) AS accidents, CAST(SUM(deaths) AS BIGINT) AS deaths
FROM acc WHERE city <> '' GROUP BY city, hour"""
)

CITY_TOP_CAUSE_SQL = (
    ACCIDENTS_CTE
    + """,
pc AS (SELECT city, cause, count(*) AS n FROM acc WHERE city <> '' GROUP BY city, cause),
tot AS (SELECT city, CAST(SUM(n) AS BIGINT) AS city_accidents FROM pc GROUP BY city),
best AS (
  SELECT city, cause, n, row_number() OVER (PARTITION BY city ORDER BY n DESC, cause) AS rk
  FROM pc WHERE cause IS NOT NULL
)
SELECT b.city, b.cause AS top_cause, b.n AS cause_accidents, t.city_accidents
FROM best b JOIN tot t USING (city) WHERE rk = 1"""
)

CELL_HOUR_COUNTS_SQL = (
    ACCIDENTS_CTE
    + """
SELECT ROUND(lat_idx * CAST(0.01 AS DOUBLE), 6) AS grid_lat, ROUND(lng_idx * CAST(0.01 AS DOUBLE), 6) AS grid_lng,
  hour, count(*) AS accidents, CAST(SUM(deaths) AS BIGINT) AS deaths, CAST(SUM(injuries) AS BIGINT) AS injuries
FROM acc WHERE hour IS NOT NULL GROUP BY lat_idx, lng_idx, hour"""
)

CITY_MONTHLY_TREND_SQL = (
    ACCIDENTS_CTE
    + """,
cm AS (
  SELECT city, month, count(*) AS accidents, CAST(SUM(deaths) AS BIGINT) AS deaths
  FROM acc WHERE city <> '' AND month IS NOT NULL GROUP BY city, month
)
SELECT *, CAST(SUM(accidents) OVER (PARTITION BY city ORDER BY month) AS BIGINT) AS cumulative_accidents FROM cm"""
)


def _simple_grid(cte: str, cells_per_degree: int, scope: str | None) -> str:
    res = f"CAST({1.0 / cells_per_degree!r} AS DOUBLE)"
    keys = f"{scope}, lat_idx, lng_idx" if scope else "lat_idx, lng_idx"
    peak = (
        f"JOIN (SELECT {scope}, MAX(risk_score_raw) AS mx FROM c GROUP BY {scope}) USING ({scope})"
        if scope
        else ", (SELECT MAX(risk_score_raw) AS mx FROM c)"
    )
    return (
        cte
        + f""",
c AS (
  SELECT {keys}, count(*) AS total_accidents, CAST(SUM(deaths) AS BIGINT) AS total_deaths,
    CAST(SUM(injuries) AS BIGINT) AS total_injuries, count(*) FILTER (WHERE severity = 'A1') AS a1_fatal_count,
    CAST(SUM(deaths) * 10 + SUM(injuries) * 3 + count(*) AS BIGINT) AS risk_score_raw
  FROM acc {"WHERE " + scope + " IS NOT NULL" if scope else ""} GROUP BY {keys}
),
s AS (
  SELECT *, ROUND(lat_idx * {res}, 6) AS grid_lat, ROUND(lng_idx * {res}, 6) AS grid_lng, {_SCORE} AS risk_score
  FROM c {peak}
)"""
    )


RISK_GRID_FINE_SQL = (
    _simple_grid(FINE_ACCIDENTS_CTE, 1000, None)
    + f"""
SELECT grid_lat, grid_lng, total_accidents, total_deaths, total_injuries, a1_fatal_count, risk_score_raw,
  risk_score, {_LEVEL.format(s='risk_score')} AS risk_level FROM s"""
)

MONTHLY_RISK_GRID_SQL = (
    _simple_grid(ACCIDENTS_CTE, 100, "month")
    + f"""
SELECT month, grid_lat, grid_lng, total_accidents AS accidents, total_deaths AS deaths,
  total_injuries AS injuries, risk_score_raw, risk_score, {_LEVEL.format(s='risk_score')} AS risk_level FROM s"""
)

FATAL_CELLS_SQL = (
    GRID_BASE
    + """
SELECT grid_lat, grid_lng, a1_fatal_count, total_deaths, total_accidents, risk_score,
  CAST(rank() OVER (ORDER BY total_deaths DESC, total_accidents DESC) AS INTEGER) AS rank
FROM grid WHERE a1_fatal_count >= 1"""
)

GI_STAR_HOTSPOTS_SQL = (
    GRID_BASE
    + """,
m AS (SELECT count(*) AS n, SUM(risk_score_raw) AS s1, SUM(risk_score_raw * risk_score_raw) AS s2 FROM grid_i),
nb AS (
  SELECT a.lat_idx, a.lng_idx, a.grid_lat, a.grid_lng, count(*) AS w, SUM(b.risk_score_raw) AS sx
  FROM grid_i a JOIN grid_i b ON abs(a.lat_idx - b.lat_idx) <= 1 AND abs(a.lng_idx - b.lng_idx) <= 1
  GROUP BY a.lat_idx, a.lng_idx, a.grid_lat, a.grid_lng
),
g AS (
  SELECT nb.*, m.n, CAST(m.s1 AS DOUBLE) / m.n AS mean,
    sqrt(CAST(m.s2 AS DOUBLE) / m.n - (CAST(m.s1 AS DOUBLE) / m.n) * (CAST(m.s1 AS DOUBLE) / m.n)) AS sd
  FROM nb, m
)
SELECT grid_lat, grid_lng, w AS neighbours,
  CASE WHEN n >= 2 AND sd * sqrt((n * w - w * w) / (n - 1.0)) <> 0
       THEN (sx - mean * w) / (sd * sqrt((n * w - w * w) / (n - 1.0))) END AS gi_star
FROM g"""
)

SCORE_SHIFT_SQL = (
    ACCIDENTS_CTE
    + f""",
b_cells AS (
  SELECT lat_idx, lng_idx, count(*) AS acc_n,
    CAST(SUM(deaths) * 10 + SUM(injuries) * 3 + count(*) AS BIGINT) AS risk_score_raw
  FROM acc WHERE loaded_at < TIMESTAMP '2025-07-01 00:00:00' GROUP BY lat_idx, lng_idx
),
a_cells AS (
  SELECT lat_idx, lng_idx, count(*) AS acc_n,
    CAST(SUM(deaths) * 10 + SUM(injuries) * 3 + count(*) AS BIGINT) AS risk_score_raw
  FROM acc GROUP BY lat_idx, lng_idx
),
b AS (SELECT *, {_SCORE} AS risk_score FROM b_cells, (SELECT MAX(risk_score_raw) AS mx FROM b_cells)),
a AS (SELECT *, {_SCORE} AS risk_score FROM a_cells, (SELECT MAX(risk_score_raw) AS mx FROM a_cells))
SELECT ROUND(a.lat_idx * CAST(0.01 AS DOUBLE), 6) AS grid_lat, ROUND(a.lng_idx * CAST(0.01 AS DOUBLE), 6) AS grid_lng,
  b.risk_score AS score_before, a.risk_score AS score_after,
  CASE WHEN b.risk_score IS NULL THEN NULL ELSE {_LEVEL.format(s='b.risk_score')} END AS level_before,
  {_LEVEL.format(s='a.risk_score')} AS level_after,
  CAST(a.acc_n - COALESCE(b.acc_n, 0) AS BIGINT) AS accidents_added
FROM a LEFT JOIN b USING (lat_idx, lng_idx)"""
)

CASUALTY_PARSE_SQL = (
    ACCIDENTS_CTE
    + """
SELECT DISTINCT record_id, casualties, deaths, injuries, casualties_parsed AS parsed FROM typed"""
)

CITY_EXTRACTION_SQL = """
SELECT police_unit, regexp_extract(police_unit, '^(.{2,3}[縣市])', 1) AS city, count(*) AS party_rows
FROM party_records WHERE police_unit IS NOT NULL GROUP BY police_unit"""

REJECTED_ROWS_SQL = (
    ACCIDENTS_CTE
    + """
SELECT DISTINCT record_id,
  CASE WHEN NOT coords_parse THEN 'bad_coordinates' WHEN NOT in_box THEN 'outside_box'
       ELSE 'not_first_party' END AS reason
FROM flags WHERE NOT (in_box AND first_party)"""
)

DUPLICATE_ROWS_SQL = """
SELECT record_id, count(*) AS copies FROM party_records GROUP BY record_id HAVING count(*) > 1"""

DATA_QUALITY_REPORT_SQL = (
    ACCIDENTS_CTE
    + """,
c AS (
  SELECT
    count(*) FILTER (WHERE NOT coords_parse) AS bad_coordinates,
    count(*) FILTER (WHERE coords_parse AND NOT in_box) AS outside_box,
    count(*) FILTER (WHERE NOT first_party) AS not_first_party,
    count(*) FILTER (WHERE hour IS NULL OR hour > 23) AS bad_hour,
    count(*) FILTER (WHERE NOT casualties_parsed) AS bad_casualties,
    count(*) FILTER (WHERE speed_i IS NULL) AS bad_speed_limit,
    count(*) FILTER (WHERE month_i IS NULL OR month_i < 1 OR month_i > 12) AS bad_month,
    count(*) FILTER (WHERE COALESCE(city, '') = '') AS no_city,
    count(*) - count(DISTINCT record_id) AS repeated_row,
    count(*) AS total
  FROM flags
)
SELECT name AS "check", CAST(v AS BIGINT) AS rows, CAST(v AS DOUBLE) / total AS share
FROM c UNPIVOT (v FOR name IN (bad_coordinates, outside_box, not_first_party, bad_hour, bad_casualties,
  bad_speed_limit, bad_month, no_city, repeated_row))"""
)

LATE_ROWS_SQL = """
WITH r AS (SELECT DISTINCT record_id, loaded_at, occur_date FROM party_records),
d AS (
  SELECT record_id, loaded_at, CAST(TRY_STRPTIME(occur_date, '%Y%m%d') AS DATE) AS day
  FROM r WHERE regexp_matches(occur_date, '^[0-9]{8}$')
),
e AS (
  SELECT month(day) AS month,
    epoch(loaded_at) - epoch(CAST(date_trunc('month', day) + INTERVAL 1 MONTH AS TIMESTAMP)) AS secs
  FROM d WHERE day IS NOT NULL AND year(day) = 2025
)
SELECT CAST(month AS INTEGER) AS month, count(*) AS rows, count(*) FILTER (WHERE secs > 15 * 86400) AS late_rows,
  CAST(COALESCE(MAX(floor(secs / 86400)) FILTER (WHERE secs > 0), 0) AS INTEGER) AS max_delay_days
FROM e GROUP BY month"""

FILE_ROW_COUNTS_SQL = (
    ACCIDENTS_CTE
    + """
SELECT source_file, count(*) AS rows, count(DISTINCT record_id) AS distinct_records,
  count(*) FILTER (WHERE in_box AND first_party) AS accidents,
  MIN(loaded_at) AS first_loaded, MAX(loaded_at) AS last_loaded
FROM flags GROUP BY source_file"""
)

PROBES_CTE = """
probes AS (
  SELECT probe_id, lat, lng, COALESCE(radius_km, 1.0) AS radius_km,
    (lat IS NOT NULL AND lng IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lng)) AS is_valid
  FROM locations
)"""

PROBE_VALIDATION_SQL = "WITH" + PROBES_CTE + "\nSELECT * FROM probes"


def _haversine(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    h = (
        f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin(radians({lng2} - {lng1}) / 2), 2))"
    )
    hc = f"(CASE WHEN {h} < 0 THEN 0.0 WHEN {h} > 1 THEN 1.0 ELSE {h} END)"
    return f"(2 * 6371.0 * atan2(sqrt({hc}), sqrt(1 - {hc})))"


PAIRS_CTE = (
    GRID_BASE
    + ","
    + PROBES_CTE
    + f""",
pairs AS (
  SELECT p.probe_id, g.grid_lat, g.grid_lng, g.total_accidents, g.total_deaths, g.total_injuries, g.risk_score,
    {_haversine('p.lat', 'p.lng', 'g.grid_lat', 'g.grid_lng')} AS distance_km, p.radius_km
  FROM probes p, grid g
  WHERE p.is_valid AND NOT isnan(p.radius_km) AND p.radius_km >= 0
),
hits AS (SELECT * FROM pairs WHERE distance_km <= radius_km)"""
)

RADIUS_PAIRS_SQL = PAIRS_CTE + "\nSELECT probe_id, grid_lat, grid_lng, distance_km FROM hits"

NEAREST_CELL_SQL = (
    PAIRS_CTE
    + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY distance_km, grid_lat, grid_lng) AS rk FROM hits
)
SELECT probe_id, ROUND(grid_lat, 4) AS grid_lat, ROUND(grid_lng, 4) AS grid_lng,
  {_round('distance_km', 3)} AS distance_km, total_accidents AS accidents, risk_score
FROM ranked WHERE rk = 1"""
)

PROBES_WITHOUT_CELLS_SQL = (
    PAIRS_CTE
    + """
SELECT probe_id, lat, lng, radius_km FROM probes
WHERE is_valid AND probe_id NOT IN (SELECT probe_id FROM hits)"""
)


def _location_risk(pairs_cte: str, nearest_cols: bool) -> str:
    near = (
        f"""ROUND(n.grid_lat, 4) AS nearest_lat, ROUND(n.grid_lng, 4) AS nearest_lng,
  {_round('n.distance_km', 3)} AS nearest_distance_km, n.total_accidents AS nearest_accidents,
  {_round('n.risk_score', 1)} AS nearest_risk_score"""
        if nearest_cols
        else f"{_round('n.distance_km', 3)} AS nearest_distance_km"
    )
    return (
        pairs_cte
        + f""",
summ AS (
  SELECT probe_id, count(*) AS n, SUM(CAST(ROUND(risk_score * 10) AS BIGINT)) AS t, MAX(risk_score) AS mx,
    CAST(SUM(total_accidents) AS BIGINT) AS acc, CAST(SUM(total_deaths) AS BIGINT) AS dth,
    CAST(SUM(total_injuries) AS BIGINT) AS inj
  FROM hits GROUP BY probe_id
),
near AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY distance_km, grid_lat, grid_lng) AS rk FROM hits
  ) WHERE rk = 1
),
res AS (
  SELECT p.*, s.n, s.mx, s.acc, s.dth, s.inj,
    CASE WHEN s.n > 0 THEN ((s.t * 2 + s.n) // (2 * s.n)) / 10.0 END AS mean
  FROM probes p LEFT JOIN summ s USING (probe_id)
)
SELECT r.probe_id, r.lat, r.lng, r.radius_km, r.is_valid,
  CASE WHEN r.is_valid AND r.n IS NOT NULL THEN r.mean WHEN r.is_valid THEN 0.0 END AS risk_score,
  CASE WHEN r.is_valid AND r.n IS NOT NULL THEN {_round('r.mx', 1)} END AS max_risk_score,
  CASE WHEN r.is_valid AND r.n IS NOT NULL THEN {_LEVEL.format(s='r.mean')} WHEN r.is_valid THEN 'NO_DATA' END
    AS risk_level,
  CASE WHEN r.is_valid THEN COALESCE(r.acc, 0) END AS total_accidents,
  CASE WHEN r.is_valid THEN COALESCE(r.dth, 0) END AS total_deaths,
  CASE WHEN r.is_valid THEN COALESCE(r.inj, 0) END AS total_injuries,
  CASE WHEN r.is_valid THEN COALESCE(r.n, 0) END AS cells_in_radius,
  {near}
FROM res r LEFT JOIN near n USING (probe_id)"""
    )


LOCATION_RISK_SQL = _location_risk(PAIRS_CTE, True)

FINE_PAIRS_CTE = (
    _simple_grid(FINE_ACCIDENTS_CTE, 1000, None)
    + ","
    + PROBES_CTE
    + f""",
pairs AS (
  SELECT p.probe_id, g.grid_lat, g.grid_lng, g.total_accidents, g.total_deaths, g.total_injuries, g.risk_score,
    {_haversine('p.lat', 'p.lng', 'g.grid_lat', 'g.grid_lng')} AS distance_km, p.radius_km
  FROM probes p, s g
  WHERE p.is_valid AND NOT isnan(p.radius_km) AND p.radius_km >= 0
),
hits AS (SELECT * FROM pairs WHERE distance_km <= radius_km)"""
)

LOCATION_RISK_FINE_GRID_SQL = _location_risk(FINE_PAIRS_CTE, False)

ACCOUNT_EXPOSURE_SQL = (
    "WITH lr AS ("
    + LOCATION_RISK_SQL
    + f""")
SELECT l.account_id, count(*) AS requests, count(*) FILTER (WHERE lr.is_valid) AS valid_requests,
  count(*) FILTER (WHERE lr.is_valid AND lr.cells_in_radius > 0) AS scored,
  {_mean_of_tenths('lr.risk_score', 'count(*) FILTER (WHERE lr.is_valid)', 2, 'lr.is_valid')} AS mean_risk_score,
  count(*) FILTER (WHERE lr.risk_level = 'HIGH') AS high_requests
FROM locations l JOIN lr USING (probe_id) GROUP BY l.account_id"""
)

POINT_CELL_LOOKUP_SQL = (
    GRID_BASE
    + ","
    + PROBES_CTE
    + f""",
snapped AS (
  SELECT probe_id, lat, lng,
    CAST(ROUND(CAST(ROUND(lat, 6) AS DECIMAL(38,6)), 2) * 100 AS BIGINT) AS lat_idx,
    CAST(ROUND(CAST(ROUND(lng, 6) AS DECIMAL(38,6)), 2) * 100 AS BIGINT) AS lng_idx
  FROM probes WHERE is_valid
),
cen AS (
  SELECT *, ROUND(lat_idx * CAST(0.01 AS DOUBLE), 6) AS glat, ROUND(lng_idx * CAST(0.01 AS DOUBLE), 6) AS glng
  FROM snapped
)
SELECT c.probe_id, c.glat AS grid_lat, c.glng AS grid_lng, {_haversine('c.lat', 'c.lng', 'c.glat', 'c.glng')} AS distance_km,
  COALESCE(g.total_accidents, 0) AS total_accidents, COALESCE(g.risk_score, 0.0) AS risk_score,
  COALESCE(g.risk_level, 'NO_DATA') AS risk_level
FROM cen c LEFT JOIN grid_i g USING (lat_idx, lng_idx)"""
)

CELL_NEIGHBOURHOOD_RISK_SQL = (
    GRID_BASE
    + f""",
pairs AS (
  SELECT a.grid_lat, a.grid_lng, b.risk_score, b.total_accidents,
    {_haversine('a.grid_lat', 'a.grid_lng', 'b.grid_lat', 'b.grid_lng')} AS d
  FROM grid a JOIN grid b ON abs(a.grid_lat - b.grid_lat) < 0.05 AND abs(a.grid_lng - b.grid_lng) < 0.05
)
SELECT grid_lat, grid_lng, count(*) AS neighbour_cells,
  {_mean_of_tenths('risk_score', 'count(*)', 1)} AS mean_risk_score,
  MAX(risk_score) AS max_risk_score, CAST(SUM(total_accidents) AS BIGINT) AS total_accidents
FROM pairs WHERE d <= 1.0 GROUP BY grid_lat, grid_lng"""
)

SCAN_FILE_SELECTION_SQL = """
SELECT file_name,
  (starts_with(file_name, 'inbox/') AND NOT contains(substring(file_name, 7), '/')
   AND starts_with(substring(file_name, 7), '114年度') AND ends_with(file_name, '.csv')) AS selected,
  count(*) AS lines
FROM source_lines GROUP BY file_name"""

def _delivery_ctes() -> str:
    from georisk.config import SOURCE_HEADERS

    expected = "[" + ", ".join(f"'{h}'" for h, _ in SOURCE_HEADERS) + "]"
    bom = chr(0xFEFF)
    return f"""
WITH sel AS (
  SELECT * FROM source_lines
  WHERE starts_with(file_name, 'inbox/') AND NOT contains(substring(file_name, 7), '/')
    AND starts_with(substring(file_name, 7), '114年度') AND ends_with(file_name, '.csv')
),
split AS (
  SELECT file_name, line_no, line,
    list_transform(
      regexp_extract_all(
        ',' || CASE WHEN line_no = 1 THEN regexp_replace(line, '^{bom}', '') ELSE line END,
        ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda x: CASE WHEN starts_with(x, '"') AND ends_with(x, '"') AND length(x) >= 2
                THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS f
  FROM sel
),
hdr AS (
  SELECT d.file_name, COALESCE(s.f, CAST([] AS VARCHAR[])) AS header
  FROM (SELECT DISTINCT file_name FROM sel) d LEFT JOIN split s ON s.file_name = d.file_name AND s.line_no = 1
),
chk AS (
  SELECT file_name, header,
    list_filter({expected}, lambda e: NOT list_contains(header, e)) AS missing,
    list_filter(header, lambda h: NOT list_contains({expected}, h)) AS extra,
    list_transform({expected}, lambda e: COALESCE(list_position(header, e), 0)) AS pos
  FROM hdr
)"""


HEADER_VALIDATION_SQL = (
    _delivery_ctes()
    + """
SELECT file_name, len(missing) = 0 AND pos = list_sort(pos) AS accepted, missing, extra,
  len(missing) = 0 AND pos <> list_sort(pos) AS reordered
FROM chk"""
)


def _csv_ingest() -> str:
    from georisk.config import SOURCE_HEADERS

    fields = ",\n  ".join(
        f"NULLIF(s.f[a.pos[{i + 1}]], '') AS {name}" for i, (_, name) in enumerate(SOURCE_HEADERS)
    )
    return (
        _delivery_ctes()
        + f""",
acc AS (SELECT file_name, pos FROM chk WHERE len(missing) = 0 AND pos = list_sort(pos))
SELECT s.file_name, s.line_no,
  {fields}
FROM split s JOIN acc a USING (file_name)
WHERE s.line_no > 1 AND trim(s.line) <> ''"""
    )


CSV_INGEST_SQL = _csv_ingest()


def _grid_from_files() -> str:
    from georisk.config import SOURCE_HEADERS

    fields = ",\n    ".join(
        f"NULLIF(s.f[a.pos[{i + 1}]], '') AS {name}" for i, (_, name) in enumerate(SOURCE_HEADERS)
    )
    rows = f""",
accepted AS (SELECT file_name, pos FROM chk WHERE len(missing) = 0 AND pos = list_sort(pos)),
files_rows AS (
  SELECT CAST(NULL AS BIGINT) AS record_id, CAST(NULL AS TIMESTAMP) AS loaded_at,
    {fields}
  FROM split s JOIN accepted a USING (file_name)
  WHERE s.line_no > 1 AND trim(s.line) <> ''
),"""
    typed = _typed(100).replace("FROM party_records r", "FROM files_rows r")
    return _delivery_ctes() + rows + typed + "," + GRID_CTES + "\nSELECT * FROM grid"


RISK_GRID_FROM_FILES_SQL = _grid_from_files()

CELL_RISK_TREND_SQL = f"""
WITH m AS (SELECT * FROM ({MONTHLY_RISK_GRID_SQL}) WHERE month BETWEEN 1 AND 12),
paired AS (
  SELECT COALESCE(a.grid_lat, b.grid_lat) AS grid_lat, COALESCE(a.grid_lng, b.grid_lng) AS grid_lng,
    CAST(COALESCE(a.month, b.month + 1) AS INT) AS month,
    COALESCE(b.risk_score, 0.0) AS previous_score, COALESCE(a.risk_score, 0.0) AS score
  FROM m a FULL JOIN m b ON a.month = b.month + 1 AND a.grid_lat = b.grid_lat AND a.grid_lng = b.grid_lng
)
SELECT *, ROUND(score - previous_score, 1) AS change, ROUND(score - previous_score, 1) > 0 AS worse
FROM paired WHERE month IN (SELECT month FROM m) AND month - 1 IN (SELECT month FROM m)
"""

BILLABLE_REQUESTS_SQL = """
WITH r AS (
  SELECT probe_id, account_id, client_ref, lat, lng, COALESCE(radius_km, 1.0) AS radius_km, requested_at,
    COALESCE(NOT isnan(lat) AND NOT isnan(lng), FALSE) AS is_valid
  FROM locations
), judged AS (
  SELECT account_id, requested_at, is_valid, is_valid AND EXISTS (
    SELECT 1 FROM r e WHERE e.is_valid AND e.account_id IS NOT DISTINCT FROM r.account_id
      AND e.client_ref IS NOT DISTINCT FROM r.client_ref AND e.lat = r.lat AND e.lng = r.lng AND e.radius_km = r.radius_km
      AND (e.requested_at < r.requested_at OR (e.requested_at = r.requested_at AND e.probe_id < r.probe_id))
      AND e.requested_at >= r.requested_at - INTERVAL 120 SECOND
  ) AS is_repeat
  FROM r
)
SELECT account_id, CAST(date_trunc('month', requested_at) AS DATE) AS month, COUNT(*) AS requests,
  COUNT(*) FILTER (NOT is_valid) AS refused, COUNT(*) FILTER (is_repeat) AS repeats,
  COUNT(*) FILTER (is_valid AND NOT is_repeat) AS billable
FROM judged GROUP BY ALL
"""

QUERIES: dict[str, str] = {
    "cell_risk_trend": CELL_RISK_TREND_SQL,
    "billable_requests": BILLABLE_REQUESTS_SQL,
    "clean_accidents": CLEAN_ACCIDENTS_SQL,
    "risk_grid_build": RISK_GRID_SQL,
    "delivery_merge_grid": RISK_GRID_SQL,
    "stream_risk_grid": RISK_GRID_SQL,
    "city_stats": CITY_STATS_SQL,
    "hourly_stats": HOURLY_STATS_SQL,
    "cause_stats": CAUSE_STATS_SQL,
    "run_totals": RUN_TOTALS_SQL,
    "riskiest_cells": RISKIEST_CELLS_SQL,
    "top_cities": TOP_CITIES_SQL,
    "grid_csv_roundtrip": GRID_CSV_ROUNDTRIP_SQL,
    "hotspots": HOTSPOTS_SQL,
    "dataset_summary": DATASET_SUMMARY_SQL,
    "risk_distribution": RISK_DISTRIBUTION_SQL,
    "monthly_stats": MONTHLY_STATS_SQL,
    "severity_stats": SEVERITY_STATS_SQL,
    "weather_stats": WEATHER_STATS_SQL,
    "road_type_stats": ROAD_TYPE_STATS_SQL,
    "speed_limit_stats": SPEED_LIMIT_STATS_SQL,
    "weather_road_matrix": WEATHER_ROAD_MATRIX_SQL,
    "daypart_stats": DAYPART_STATS_SQL,
    "party_type_stats": PARTY_TYPE_STATS_SQL,
    "party_age_stats": PARTY_AGE_STATS_SQL,
    "city_hourly_matrix": CITY_HOURLY_MATRIX_SQL,
    "city_top_cause": CITY_TOP_CAUSE_SQL,
    "cell_hour_counts": CELL_HOUR_COUNTS_SQL,
    "city_monthly_trend": CITY_MONTHLY_TREND_SQL,
    "risk_grid_fine": RISK_GRID_FINE_SQL,
    "monthly_risk_grid": MONTHLY_RISK_GRID_SQL,
    "fatal_cells": FATAL_CELLS_SQL,
    "gi_star_hotspots": GI_STAR_HOTSPOTS_SQL,
    "score_shift": SCORE_SHIFT_SQL,
    "casualty_parse": CASUALTY_PARSE_SQL,
    "city_extraction": CITY_EXTRACTION_SQL,
    "rejected_rows": REJECTED_ROWS_SQL,
    "duplicate_rows": DUPLICATE_ROWS_SQL,
    "data_quality_report": DATA_QUALITY_REPORT_SQL,
    "late_rows": LATE_ROWS_SQL,
    "file_row_counts": FILE_ROW_COUNTS_SQL,
    "probe_validation": PROBE_VALIDATION_SQL,
    "radius_pairs": RADIUS_PAIRS_SQL,
    "nearest_cell": NEAREST_CELL_SQL,
    "probes_without_cells": PROBES_WITHOUT_CELLS_SQL,
    "location_risk": LOCATION_RISK_SQL,
    "location_risk_fine_grid": LOCATION_RISK_FINE_GRID_SQL,
    "account_exposure": ACCOUNT_EXPOSURE_SQL,
    "point_cell_lookup": POINT_CELL_LOOKUP_SQL,
    "cell_neighbourhood_risk": CELL_NEIGHBOURHOOD_RISK_SQL,
    "scan_file_selection": SCAN_FILE_SELECTION_SQL,
    "header_validation": HEADER_VALIDATION_SQL,
    "csv_ingest": CSV_INGEST_SQL,
    "results_reload": RESULTS_RELOAD_SQL,
    "risk_grid_from_files": RISK_GRID_FROM_FILES_SQL,
    "stream_csv_ingest": CSV_INGEST_SQL,
}
