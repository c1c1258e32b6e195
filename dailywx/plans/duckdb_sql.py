"""DuckDB SQL that states, independently of Spark, what the jobs return.

Each constant computes one job's result over the input tables registered as
views under their table names (observations, station_lines, ...), with the
default window 2022-04-01 to 2024-03-31 and the seven configured metric
columns. The tests run both and compare. The SQL is written from the
warehouse's rules, not derived from the Spark plans.
"""

from __future__ import annotations

WINDOW_START = "DATE '2022-04-01'"
WINDOW_END = "DATE '2024-03-31'"
METRIC_ELEMENTS = ("AWND", "PRCP", "SNOW", "SNWD", "TAVG", "TMAX", "TMIN")

_STRIP = "' ' || chr(9)"


def _field(first: int, last: int) -> str:
    return f"nullif(trim(substring(line, {first}, {last - first + 1}), {_STRIP}), '')"


def _decimal(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN try_cast({expr} AS DOUBLE) END"
    )


def _year(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN try_cast({expr} AS INTEGER) END"


def _obs_date(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') THEN try_strptime({expr}, '%Y%m%d')::DATE "
        f"WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN try_strptime({expr}, '%Y-%m-%d')::DATE END"
    )


_METRIC_AGGS = ",\n    ".join(
    f"max(CASE WHEN element = '{e}' THEN value_converted END) AS {e.lower()},\n"
    f"    max(CASE WHEN element = '{e}' THEN is_trace END) AS {e.lower()}_is_trace"
    for e in METRIC_ELEMENTS
)
METRIC_COLUMNS = ", ".join(f"{e.lower()}, {e.lower()}_is_trace" for e in METRIC_ELEMENTS)

# Common table expressions of the warehouse chain, shared by the queries below.
CHAIN = f"""
typed AS (
  SELECT station_id,
         {_obs_date('observation_date')} AS obs_date,
         element,
         nullif(CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN try_cast(value AS INTEGER) END, -9999) AS value,
         nullif(trim(m_flag), '') AS mflag,
         nullif(trim(q_flag), '') AS qflag,
         nullif(trim(s_flag), '') AS sflag
  FROM observations
),
staged AS (
  SELECT *, qflag IS NULL AS passed_qa FROM typed
  WHERE obs_date BETWEEN {WINDOW_START} AND {WINDOW_END}
),
raw_stations AS (
  SELECT {_field(1, 11)} AS station_id, {_field(13, 20)} AS latitude, {_field(22, 30)} AS longitude,
         {_field(32, 37)} AS elevation, {_field(39, 40)} AS state, {_field(42, 71)} AS station_name,
         {_field(73, 75)} AS gsn_flag, {_field(77, 79)} AS hcn_crn_flag, {_field(81, 85)} AS wmo_id
  FROM station_lines WHERE regexp_matches(line, '[^ \\t]')
),
stations AS (
  SELECT station_id, {_decimal('latitude')} AS latitude, {_decimal('longitude')} AS longitude,
         nullif({_decimal('elevation')}, -999.9) AS elevation_m, state, station_name, wmo_id
  FROM raw_stations
),
raw_inventory AS (
  SELECT {_field(1, 11)} AS station_id, {_field(13, 20)} AS latitude, {_field(22, 30)} AS longitude,
         {_field(32, 35)} AS element, {_field(37, 40)} AS first_year, {_field(42, 45)} AS last_year
  FROM inventory_lines WHERE regexp_matches(line, '[^ \\t]')
),
inventory AS (
  SELECT station_id, element, {_year('first_year')} AS first_year, {_year('last_year')} AS last_year
  FROM raw_inventory
),
countries AS (
  SELECT {_field(1, 2)} AS country_code, {_field(4, 64)} AS country_name
  FROM country_lines WHERE regexp_matches(line, '[^ \\t]')
),
converted AS (
  SELECT s.station_id, s.obs_date, s.element, s.value / e.scale_divisor AS value_converted,
         s.mflag = 'T' AS is_trace, e.unit
  FROM staged s JOIN element_config e ON s.element = e.element
  WHERE s.passed_qa AND s.station_id IN (SELECT station_id FROM target_stations)
),
station_elements AS (
  SELECT DISTINCT station_id, element FROM inventory
  WHERE station_id IN (SELECT station_id FROM target_stations)
    AND element IN (SELECT element FROM element_config)
    AND last_year >= year({WINDOW_START}) AND first_year <= year({WINDOW_END})
),
pivoted AS (
  SELECT station_id, obs_date,
    {_METRIC_AGGS}
  FROM converted GROUP BY station_id, obs_date
),
station_meta AS (
  SELECT station_id, m.station_name, m.latitude, m.longitude, m.elevation_m FROM (
    SELECT station_id, min({{'station_name': station_name, 'latitude': latitude,
                           'longitude': longitude, 'elevation_m': elevation_m}}) AS m
    FROM stations GROUP BY station_id)
),
mart AS (
  SELECT t.city, m.station_name, m.latitude, m.longitude, m.elevation_m, p.station_id, p.obs_date,
         {', '.join(f'p.{e.lower()}, p.{e.lower()}_is_trace' for e in METRIC_ELEMENTS)}
  FROM pivoted p JOIN target_stations t ON p.station_id = t.station_id
  LEFT JOIN station_meta m ON p.station_id = m.station_id
)
"""


def _with(select: str) -> str:
    return f"WITH {CHAIN}\n{select}"


STAGED_OBSERVATIONS_SQL = _with("SELECT * FROM staged")
QUARANTINED_ROWS_SQL = _with("SELECT * FROM staged WHERE NOT passed_qa")
STAGED_STATIONS_SQL = _with("SELECT * FROM stations")
STAGED_INVENTORY_SQL = _with("SELECT * FROM inventory")
STAGED_COUNTRIES_SQL = _with("SELECT * FROM countries")
CONVERTED_OBSERVATIONS_SQL = _with("SELECT * FROM converted")
STATION_ELEMENTS_SQL = _with("SELECT * FROM station_elements")
PIVOT_COLUMNS_SQL = _with(
    "SELECT CAST(row_number() OVER (ORDER BY element) AS INTEGER) AS position, element, "
    "lower(element) AS column_name FROM (SELECT DISTINCT element FROM station_elements)"
)
DAILY_PIVOT_SQL = _with("SELECT * FROM pivoted")
DAILY_WEATHER_SQL = _with("SELECT * FROM mart")

TARGET_OBSERVATIONS_SQL = (
    "SELECT * FROM observations WHERE station_id IN (SELECT station_id FROM target_stations)"
)

RAW_ROW_COUNTS_SQL = _with(
    """SELECT 'raw_stations' AS table_name, count(*)::BIGINT AS row_count FROM raw_stations
UNION ALL SELECT 'raw_inventory', count(*)::BIGINT FROM raw_inventory
UNION ALL SELECT 'raw_countries', count(*)::BIGINT FROM countries
UNION ALL SELECT 'raw_observations', count(*)::BIGINT FROM observations"""
)

SEED_REPEATED_KEYS_SQL = """
SELECT 'target_stations' AS seed, station_id AS key_value, count(*)::BIGINT AS n
FROM target_stations GROUP BY station_id HAVING count(*) > 1
UNION ALL
SELECT 'element_config', element, count(*)::BIGINT FROM element_config GROUP BY element HAVING count(*) > 1
"""

STAGING_REJECTS_SQL = _with(
    f"""SELECT station_id, reason, count(*)::BIGINT AS row_count FROM (
  SELECT station_id, CASE WHEN obs_date IS NULL THEN 'bad_date'
    WHEN NOT (obs_date BETWEEN {WINDOW_START} AND {WINDOW_END}) THEN 'outside_window'
    WHEN value IS NULL THEN 'missing_value' END AS reason
  FROM typed) WHERE reason IS NOT NULL GROUP BY station_id, reason"""
)

TMAX_NOT_NULL_SQL = _with(
    """SELECT m.station_id, m.obs_date,
  (SELECT count(*) FROM staged s WHERE s.station_id = m.station_id AND s.obs_date = m.obs_date
     AND s.element = 'TMAX')::BIGINT AS tmax_source_rows
FROM mart m WHERE m.tmax IS NULL"""
)
REPEATED_CITIES_SQL = (
    "SELECT city, count(*)::BIGINT AS n FROM target_stations WHERE city IS NOT NULL "
    "GROUP BY city HAVING count(*) > 1"
)
REPEATED_STAGED_KEYS_SQL = _with(
    "SELECT station_id, obs_date, element, count(*)::BIGINT AS n FROM staged "
    "GROUP BY station_id, obs_date, element HAVING count(*) > 1"
)
TMAX_OUT_OF_RANGE_SQL = _with(
    "SELECT station_id, obs_date, tmax FROM mart WHERE tmax < -60 OR tmax > 50"
)
TMAX_BELOW_TMIN_SQL = _with(
    "SELECT station_id, obs_date, tmax, tmin FROM mart WHERE tmax < tmin"
)
_CHECK_COUNTS = """, results AS (
  SELECT 'stg_obs_station_id_not_null' AS check_name, count(*) FILTER (WHERE station_id IS NULL) AS failures FROM staged
  UNION ALL SELECT 'stg_obs_obs_date_not_null', count(*) FILTER (WHERE obs_date IS NULL) FROM staged
  UNION ALL SELECT 'stg_obs_element_not_null', count(*) FILTER (WHERE element IS NULL) FROM staged
  UNION ALL SELECT 'stg_obs_value_min', count(*) FILTER (WHERE element IN ('TMAX', 'TMIN') AND value < -9998) FROM staged
  UNION ALL SELECT 'stg_stations_station_id_not_null', count(*) FILTER (WHERE station_id IS NULL) FROM stations
  UNION ALL SELECT 'stg_stations_station_id_unique', (SELECT count(*) FROM (SELECT station_id FROM stations
      WHERE station_id IS NOT NULL GROUP BY station_id HAVING count(*) > 1))
  UNION ALL SELECT 'stg_inventory_station_id_not_null', count(*) FILTER (WHERE station_id IS NULL) FROM inventory
  UNION ALL SELECT 'mart_key_unique', (SELECT count(*) FROM (SELECT station_id, obs_date FROM mart
      GROUP BY station_id, obs_date HAVING count(*) > 1))
  UNION ALL SELECT 'mart_station_id_not_null', count(*) FILTER (WHERE station_id IS NULL) FROM mart
  UNION ALL SELECT 'mart_obs_date_not_null', count(*) FILTER (WHERE obs_date IS NULL) FROM mart
  UNION ALL SELECT 'mart_tmax_range', count(*) FILTER (WHERE tmax < -60 OR tmax > 50) FROM mart
  UNION ALL SELECT 'mart_tmax_gte_tmin', count(*) FILTER (WHERE tmax < tmin) FROM mart
)"""

CHECK_RESULTS_SQL = _with(
    _CHECK_COUNTS
    + """
SELECT check_name, failures::BIGINT AS failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM results"""
)

REFRESH_OUTCOME_SQL = _with(
    _CHECK_COUNTS
    + """, failed AS (
  SELECT CASE WHEN check_name LIKE 'stg_obs_%' THEN 'stg_observations' WHEN check_name LIKE 'stg_stations_%' THEN 'stg_stations'
              WHEN check_name LIKE 'stg_inventory_%' THEN 'stg_inventory' ELSE 'mart_daily_weather' END AS table_name,
         count_if(failures > 0) AS n
  FROM results GROUP BY 1
), gates AS (
  SELECT max(n) FILTER (WHERE table_name = 'stg_observations') = 0 AS observations_pass,
         coalesce(sum(n) FILTER (WHERE table_name LIKE 'stg_%'), 0) = 0 AS staging_passes,
         sum(n) = 0 AS all_pass
  FROM failed
)
SELECT table_name, CASE WHEN table_name = 'mart_daily_weather' AND NOT staging_passes THEN 'skipped'
                        WHEN n > 0 THEN 'failed' ELSE 'built' END AS status,
       CASE WHEN table_name = 'mart_daily_weather' AND NOT staging_passes THEN 0 ELSE n END::BIGINT AS failed_checks
FROM failed, gates
UNION ALL SELECT 'mart_quality_summary', CASE WHEN observations_pass THEN 'built' ELSE 'skipped' END, 0 FROM gates
UNION ALL SELECT 'narratives', CASE WHEN all_pass THEN 'built' ELSE 'skipped' END, 0 FROM gates"""
)

QUALITY_SUMMARY_SQL = _with(
    """SELECT station_id, element, date_trunc('month', obs_date)::DATE AS observation_month, qflag,
       count(*)::BIGINT AS flagged_rows
FROM staged WHERE qflag IS NOT NULL
GROUP BY ALL ORDER BY flagged_rows DESC, station_id, element, observation_month, qflag"""
)
CITY_COVERAGE_SQL = _with(
    "SELECT city, count(*)::BIGINT AS days, min(obs_date) AS first_day, max(obs_date) AS last_day "
    "FROM mart GROUP BY city ORDER BY city"
)
NARRATIVE_PARITY_SQL = _with(
    """SELECT (SELECT count(*) FROM mart)::BIGINT AS mart_rows,
       (SELECT count(*) FROM narratives)::BIGINT AS narrative_rows,
       CASE WHEN (SELECT count(*) FROM mart) = (SELECT count(*) FROM narratives) THEN 'OK' ELSE 'MISMATCH' END AS status"""
)
VERIFY_REPORT_SQL = _with(
    """SELECT city, count(*)::BIGINT AS days, min(obs_date) AS first_day, max(obs_date) AS last_day,
       (SELECT count(*) FROM mart)::BIGINT AS mart_rows,
       (SELECT count(*) FROM narratives)::BIGINT AS narrative_rows,
       CASE WHEN (SELECT count(*) FROM mart) = (SELECT count(*) FROM narratives) THEN 'OK' ELSE 'MISMATCH' END AS parity
FROM mart GROUP BY city ORDER BY city"""
)
MISSING_DAYS_SQL = _with(
    f"""SELECT c.station_id, c.obs_date,
       CASE WHEN EXISTS (SELECT 1 FROM staged s WHERE s.station_id = c.station_id AND s.obs_date = c.obs_date)
            THEN 'excluded' ELSE 'source_gap' END AS cause
FROM (SELECT DISTINCT m.station_id, d.obs_date::DATE AS obs_date FROM mart m,
      generate_series({WINDOW_START}, {WINDOW_END}, INTERVAL 1 DAY) AS d(obs_date)) c
WHERE NOT EXISTS (SELECT 1 FROM mart m WHERE m.station_id = c.station_id AND m.obs_date = c.obs_date)"""
)
STATION_FRESHNESS_SQL = _with(
    """SELECT t.station_id, o.last_observed, i.inventory_last_year,
       CAST(DATE '2024-03-31' - o.last_observed AS INTEGER) AS days_silent
FROM (SELECT DISTINCT station_id FROM target_stations) t
LEFT JOIN (SELECT station_id, max(obs_date) AS last_observed FROM typed GROUP BY station_id) o USING (station_id)
LEFT JOIN (SELECT station_id, max(last_year) AS inventory_last_year FROM inventory GROUP BY station_id) i USING (station_id)"""
)
SNOW_RATIO_SQL = _with(
    "SELECT station_id, obs_date, snow, prcp, snow / prcp AS ratio FROM mart "
    "WHERE snow IS NOT NULL AND prcp IS NOT NULL AND prcp > 0"
)
ELEMENT_PROFILE_SQL = _with(
    """SELECT station_id, element, count(*)::BIGINT AS n, min(value) AS min_value,
       avg(value)::DOUBLE AS mean_value, max(value) AS max_value
FROM staged WHERE passed_qa AND value IS NOT NULL GROUP BY station_id, element"""
)
QUALITY_BY_COUNTRY_SQL = _with(
    """SELECT q.country_code, q.observation_month, c.country_name, q.flagged_rows, q.stations FROM (
  SELECT substring(station_id, 1, 2) AS country_code, date_trunc('month', obs_date)::DATE AS observation_month,
         count(*)::BIGINT AS flagged_rows, count(DISTINCT station_id)::BIGINT AS stations
  FROM staged WHERE qflag IS NOT NULL GROUP BY ALL) q
LEFT JOIN (SELECT country_code, min(country_name) AS country_name FROM countries GROUP BY country_code) c
  USING (country_code)"""
)
MONTHLY_STATION_SUMMARY_SQL = _with(
    """SELECT station_id, date_trunc('month', obs_date)::DATE AS month, count(*)::BIGINT AS days,
       sum(tmax::DECIMAL(38,10))::DOUBLE / count(tmax) AS mean_tmax,
       sum(tmin::DECIMAL(38,10))::DOUBLE / count(tmin) AS mean_tmin,
       sum(prcp::DECIMAL(38,10))::DOUBLE AS total_prcp,
       count(*) FILTER (WHERE prcp_is_trace)::BIGINT AS trace_days
FROM mart GROUP BY ALL"""
)
CONFLICTING_DUPLICATES_SQL = _with(
    """SELECT station_id, obs_date, element, count(*)::BIGINT AS n, count(DISTINCT value)::BIGINT AS distinct_values,
       min(value) AS min_value, max(value) AS max_value
FROM staged WHERE passed_qa GROUP BY station_id, obs_date, element HAVING count(*) > 1"""
)
INVENTORY_VS_OBSERVED_SQL = _with(
    """SELECT coalesce(e.station_id, o.station_id) AS station_id, coalesce(e.element, o.element) AS element,
       e.station_id IS NOT NULL AS expected, coalesce(o.observed_days, 0)::BIGINT AS observed_days
FROM station_elements e
FULL OUTER JOIN (SELECT station_id, element, count(DISTINCT obs_date) AS observed_days FROM converted
                 GROUP BY station_id, element) o
  ON e.station_id = o.station_id AND e.element = o.element"""
)
EXCLUDED_ELEMENTS_SQL = _with(
    """, rows_t AS (
  SELECT station_id, obs_date, element, element IN (SELECT element FROM element_config) AS listed
  FROM staged WHERE passed_qa AND station_id IN (SELECT station_id FROM target_stations)
), days AS (SELECT station_id, obs_date, bool_or(listed) AS day_listed FROM rows_t GROUP BY ALL)
SELECT element, count(*)::BIGINT AS passed_rows,
       count(DISTINCT (r.station_id, r.obs_date))::BIGINT AS station_days,
       count(DISTINCT (r.station_id, r.obs_date)) FILTER (WHERE NOT d.day_listed)::BIGINT AS lost_days
FROM rows_t r JOIN days d USING (station_id, obs_date) WHERE NOT r.listed GROUP BY element"""
)
TARGET_METADATA_GAPS_SQL = _with(
    """SELECT t.city, t.station_id,
       EXISTS (SELECT 1 FROM stations s WHERE s.station_id = t.station_id) AS has_metadata,
       (SELECT count(*) FROM station_elements e WHERE e.station_id = t.station_id)::BIGINT AS inventory_elements,
       (SELECT count(*) FROM mart m WHERE m.station_id = t.station_id)::BIGINT AS mart_rows
FROM target_stations t"""
)

# Narratives -------------------------------------------------------------------------

_PENDING = """pending AS (
  SELECT * FROM mart m WHERE NOT EXISTS (
    SELECT 1 FROM narratives n WHERE n.station_id = m.station_id AND n.obs_date = m.obs_date))"""

PENDING_ROWS_SQL = _with(f", {_PENDING}\nSELECT * FROM pending")
NEXT_PENDING_SQL = _with(f", {_PENDING}\nSELECT * FROM pending ORDER BY station_id, obs_date LIMIT 25")
STALE_NARRATIVES_SQL = _with(
    """SELECT * FROM narratives n WHERE NOT EXISTS (
  SELECT 1 FROM mart m WHERE m.station_id = n.station_id AND m.obs_date = n.obs_date)"""
)
NARRATIVE_BACKLOG_SQL = _with(
    """, flagged AS (
  SELECT city, EXISTS (SELECT 1 FROM narratives n WHERE n.station_id = m.station_id
                       AND n.obs_date = m.obs_date) AS done FROM mart m)
SELECT city, count(*)::BIGINT AS mart_rows, count(*) FILTER (WHERE done)::BIGINT AS done,
       (count(*) - count(*) FILTER (WHERE done))::BIGINT AS pending,
       count(*) FILTER (WHERE done) / count(*) AS done_share
FROM flagged GROUP BY city"""
)
EXPECTED_ELEMENT_SETS_SQL = _with(
    "SELECT station_id, list_sort(list_distinct(list(lower(element)))) AS elements "
    "FROM station_elements GROUP BY station_id"
)
UNITS_LEGEND_SQL = (
    "SELECT string_agg('- ' || lower(element) || ': ' || unit, chr(10) ORDER BY lower(element), unit) "
    "AS legend FROM element_config"
)
ASSIGN_BATCHES_SQL = _with(
    f""", {_PENDING}, ranked AS (
  SELECT station_id, obs_date, row_number() OVER (PARTITION BY station_id ORDER BY obs_date) - 1 AS rn
  FROM pending)
SELECT station_id, obs_date, (rn // 25)::INTEGER AS batch_seq, (rn % 25)::INTEGER AS position FROM ranked"""
)

_PARSED = """ok AS (
  SELECT batch_id, attempt, CASE WHEN json_valid(body) THEN body END AS jb
  FROM model_replies WHERE status = 'ok'
), arrays AS (SELECT batch_id, attempt, jb FROM ok WHERE json_type(jb) = 'ARRAY'),
elements AS (
  SELECT batch_id, attempt, CAST(e.key AS INTEGER) AS item_pos, e.value AS item
  FROM arrays, json_each(arrays.jb) AS e
), parsed AS (
  SELECT batch_id, attempt, item_pos, item ->> '$.station_id' AS station_id,
         item ->> '$.obs_date' AS obs_date, item ->> '$.narrative' AS narrative
  FROM elements
  WHERE json_type(item, '$.station_id') = 'VARCHAR' AND json_type(item, '$.obs_date') = 'VARCHAR'
    AND json_type(item, '$.narrative') = 'VARCHAR'
), validated AS (
  SELECT p.*, EXISTS (SELECT 1 FROM prompt_batches b WHERE b.batch_id = p.batch_id
                      AND b.station_id = p.station_id AND b.obs_date = p.obs_date) AS accepted
  FROM parsed p
)"""

PARSED_REPLIES_SQL = f"WITH {_PARSED}\nSELECT * FROM parsed"
UNPARSEABLE_REPLIES_SQL = f"""WITH {_PARSED}
SELECT o.batch_id, o.attempt,
       CASE WHEN json_type(o.jb) IS DISTINCT FROM 'ARRAY' THEN 'not_json_array'
            WHEN json_array_length(o.jb) = 0 THEN 'empty_array' ELSE 'no_valid_items' END AS reason
FROM ok o WHERE NOT EXISTS (SELECT 1 FROM parsed p WHERE p.batch_id = o.batch_id AND p.attempt = o.attempt)"""
VALIDATED_ITEMS_SQL = (
    f"WITH {_PARSED}\nSELECT batch_id, attempt, item_pos, station_id, obs_date, accepted FROM validated"
)

_WINNERS = f"""winners AS (
  SELECT * FROM (
    SELECT v.station_id, {_obs_date('v.obs_date')} AS obs_day, v.narrative, r.model_name, v.batch_id,
           row_number() OVER (PARTITION BY v.station_id, {_obs_date('v.obs_date')}
             ORDER BY r.received_at, v.attempt, v.item_pos, v.batch_id, v.narrative, r.model_name) AS rk
    FROM validated v JOIN model_replies r ON r.batch_id = v.batch_id AND r.attempt = v.attempt
    WHERE v.accepted AND {_obs_date('v.obs_date')} IS NOT NULL)
  WHERE rk = 1
), inserted AS (
  SELECT * FROM winners w WHERE NOT EXISTS (
    SELECT 1 FROM narratives n WHERE n.station_id = w.station_id AND n.obs_date = w.obs_day)
)"""

BATCH_STATS_SQL = f"""WITH {_PARSED}, {_WINNERS}
SELECT b.batch_id, b.sent,
  coalesce((SELECT count(*) FROM model_replies r WHERE r.batch_id = b.batch_id), 0)::BIGINT AS attempts,
  coalesce((SELECT count(*) FROM model_replies r WHERE r.batch_id = b.batch_id AND r.status = 'error'), 0)::BIGINT AS errors,
  coalesce((SELECT count(*) FROM parsed p WHERE p.batch_id = b.batch_id), 0)::BIGINT AS received,
  coalesce((SELECT count(*) FROM validated v WHERE v.batch_id = b.batch_id AND v.accepted), 0)::BIGINT AS accepted,
  coalesce((SELECT count(*) FROM inserted i WHERE i.batch_id = b.batch_id), 0)::BIGINT AS inserted
FROM (SELECT batch_id, count(*)::BIGINT AS sent FROM prompt_batches GROUP BY batch_id) b"""

MERGED_NARRATIVE_KEYS_SQL = f"""WITH {_PARSED}, {_WINNERS}
SELECT station_id, obs_date, narrative, model_name FROM narratives
UNION ALL SELECT station_id, obs_day, narrative, model_name FROM inserted"""

_MINUS = "-" + chr(0x2212)
_SPACES = " " + chr(0xA0) + chr(0x202F)
CLAIM_PATTERN = f"(?i)([{_MINUS}]?)([0-9]+(?:\\.[0-9]+)?)[{_SPACES}]*(celsius|m/s|mm)"

UNSUPPORTED_CLAIMS_SQL = _with(
    f""", claims AS (
  SELECT n.station_id, n.obs_date,
         unnest(range(1, len(regexp_extract_all(n.narrative, '{CLAIM_PATTERN}', 2)) + 1)) AS claim_pos,
         unnest(regexp_extract_all(n.narrative, '{CLAIM_PATTERN}', 1)) AS sign,
         unnest(regexp_extract_all(n.narrative, '{CLAIM_PATTERN}', 2)) AS num,
         unnest(regexp_extract_all(n.narrative, '{CLAIM_PATTERN}', 3)) AS unit_text
  FROM narratives n JOIN mart m ON m.station_id = n.station_id AND m.obs_date = n.obs_date
), vals AS (
  SELECT station_id, obs_date, lower(e.unit) AS unit, v
  FROM (UNPIVOT (SELECT station_id, obs_date, awnd, prcp, snow, snwd, tavg, tmax, tmin FROM mart)
        ON awnd, prcp, snow, snwd, tavg, tmax, tmin INTO NAME metric VALUE v) u
  JOIN element_config e ON e.element = upper(u.metric)
), typed_claims AS (
  SELECT station_id, obs_date, claim_pos::INTEGER AS claim_pos,
         CASE WHEN sign <> '' THEN -1.0 ELSE 1.0 END * CAST(num AS DOUBLE) AS claim_value,
         lower(unit_text) AS unit
  FROM claims
)
SELECT * FROM typed_claims c WHERE NOT EXISTS (
  SELECT 1 FROM vals x WHERE x.station_id = c.station_id AND x.obs_date = c.obs_date
    AND x.unit = c.unit AND x.v IS NOT NULL AND abs(x.v - c.claim_value) <= 0.05)"""
)

NARRATIVES_CSV_SQL = """SELECT station_id, strftime(obs_date, '%Y-%m-%d') AS obs_date, narrative, model_name,
       strftime(generated_at, '%Y-%m-%d %H:%M:%S.%f') AS generated_at
FROM narratives"""

# After a full refresh every mart key has a narrative, so the narratives count
# is the earlier rows plus the pending mart rows.
REFRESHED_VERIFY_REPORT_SQL = _with(
    f""", {_PENDING}, totals AS (
  SELECT (SELECT count(*) FROM mart) AS mart_rows,
         (SELECT count(*) FROM narratives) + (SELECT count(*) FROM pending) AS narrative_rows)
SELECT city, count(*)::BIGINT AS days, min(obs_date) AS first_day, max(obs_date) AS last_day,
       any_value(t.mart_rows)::BIGINT AS mart_rows, any_value(t.narrative_rows)::BIGINT AS narrative_rows,
       CASE WHEN any_value(t.mart_rows) = any_value(t.narrative_rows) THEN 'OK' ELSE 'MISMATCH' END AS parity
FROM mart, totals t GROUP BY city ORDER BY city"""
)

LAST_SEEN_SQL = _with(
    "SELECT station_id, max(obs_date) AS last_observed, count(*)::BIGINT AS rows_seen "
    "FROM typed WHERE obs_date IS NOT NULL GROUP BY station_id"
)

QUALITY_COUNTS_SQL = _with(
    """SELECT station_id, element, date_trunc('month', obs_date)::DATE AS observation_month, qflag,
       count(*)::BIGINT AS flagged_rows
FROM staged WHERE qflag IS NOT NULL GROUP BY ALL"""
)

STATION_MONTH_COMPLETENESS_SQL = _with(
    f""", cal AS (
  SELECT s.station_id, m.month::DATE AS month
  FROM (SELECT DISTINCT station_id FROM mart) s,
       generate_series(DATE '2022-04-01', {WINDOW_END}, INTERVAL 1 MONTH) AS m(month)
), counts AS (
  SELECT station_id, date_trunc('month', obs_date)::DATE AS month, count(*) AS mart_days FROM mart GROUP BY ALL
)
SELECT c.station_id, c.month,
       (least(last_day(c.month), {WINDOW_END}) - greatest(c.month, {WINDOW_START}) + 1)::BIGINT AS window_days,
       coalesce(n.mart_days, 0)::BIGINT AS mart_days,
       coalesce(n.mart_days, 0) / (least(last_day(c.month), {WINDOW_END}) - greatest(c.month, {WINDOW_START}) + 1) AS coverage
FROM cal c LEFT JOIN counts n USING (station_id, month)"""
)
TRACE_FLAG_AUDIT_SQL = _with(
    """SELECT station_id, element, count(*)::BIGINT AS trace_rows,
       count(*) FILTER (WHERE value <> 0)::BIGINT AS nonzero_trace_rows, max(value) AS max_trace_value
FROM staged WHERE passed_qa AND mflag = 'T' GROUP BY station_id, element"""
)

ELEMENT_MONTH_COMPLETENESS_SQL = _with(
    """, metric_rows AS (
  """ + "\n  UNION ALL ".join(
        f"SELECT station_id, obs_date, '{e.lower()}' AS element, {e.lower()} AS v FROM mart" for e in METRIC_ELEMENTS
    ) + """)
SELECT station_id, date_trunc('month', obs_date)::DATE AS month, element,
       count(*)::BIGINT AS mart_days, count(v)::BIGINT AS days_with_value
FROM metric_rows GROUP BY ALL"""
)
NARRATIVE_ACCURACY_BY_MODEL_SQL = UNSUPPORTED_CLAIMS_SQL.replace(
    "\nSELECT * FROM typed_claims c WHERE NOT EXISTS (",
    """, unsupported AS (
SELECT DISTINCT station_id, obs_date FROM typed_claims c WHERE NOT EXISTS (""",
).rstrip() + """)
SELECT n.model_name, count(*)::BIGINT AS narratives, count(u.station_id)::BIGINT AS with_unsupported,
       count(u.station_id) / count(*) AS unsupported_share
FROM narratives n JOIN mart m ON m.station_id = n.station_id AND m.obs_date = n.obs_date
LEFT JOIN unsupported u ON u.station_id = n.station_id AND u.obs_date = n.obs_date
GROUP BY n.model_name"""

# Choosing stations and the window ---------------------------------------------------

REPLACEMENT_STATIONS_SQL = _with(
    """, days AS (
  SELECT station_id, count(DISTINCT obs_date) AS days FROM staged
  WHERE passed_qa AND element IN (SELECT element FROM element_config) GROUP BY station_id
), places AS (
  SELECT DISTINCT station_id, radians(latitude) AS lat, radians(longitude) AS lon FROM stations
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), own AS (
  SELECT DISTINCT t.station_id, coalesce(d.days, 0) AS days FROM target_stations t LEFT JOIN days d USING (station_id)
), pairs AS (
  SELECT o.station_id, d.station_id AS replacement_id, d.days AS replacement_days,
         min(2 * 6371 * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2)
                                         + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))))) AS distance_km
  FROM own o JOIN places a ON a.station_id = o.station_id
  JOIN days d ON d.days > o.days AND d.station_id NOT IN (SELECT station_id FROM target_stations)
  JOIN places b ON b.station_id = d.station_id
  GROUP BY ALL
)
SELECT o.station_id, o.days, p.replacement_id, p.distance_km, p.replacement_days
FROM own o LEFT JOIN (
  SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY distance_km, replacement_id) = 1
) p USING (station_id)"""
)

WINDOW_SEARCH_SQL = _with(
    """, reads AS (
  SELECT DISTINCT station_id, obs_date, date_trunc('month', obs_date)::DATE AS month FROM typed
  WHERE obs_date IS NOT NULL AND qflag IS NULL AND element IN (SELECT element FROM element_config)
    AND station_id IN (SELECT station_id FROM target_stations)
), spans AS (
  SELECT a.month AS first_day, (a.month + INTERVAL 24 MONTH - INTERVAL 1 DAY)::DATE AS last_day
  FROM (SELECT DISTINCT month FROM reads) a
  WHERE (a.month + INTERVAL 23 MONTH)::DATE IN (SELECT month FROM reads)
), per_station AS (
  SELECT first_day, last_day, station_id, count(*) AS days, count(DISTINCT month) AS months
  FROM spans JOIN reads ON obs_date BETWEEN first_day AND last_day GROUP BY ALL
)
SELECT first_day, last_day, sum(days)::BIGINT AS station_days, count_if(months = 24)::BIGINT AS steady_stations
FROM per_station GROUP BY ALL"""
)

RAW_ROW_BALANCE_SQL = _with(
    f""", fates AS (
  SELECT t.element,
    CASE WHEN obs_date IS NULL THEN 'bad_date'
         WHEN obs_date NOT BETWEEN {WINDOW_START} AND {WINDOW_END} THEN 'outside_window'
         WHEN qflag IS NOT NULL THEN 'failed_qa'
         WHEN station_id NOT IN (SELECT station_id FROM target_stations) THEN 'other_station'
         WHEN t.element NOT IN (SELECT element FROM element_config) THEN 'unlisted_element'
         WHEN t.element NOT IN (SELECT element FROM station_elements) THEN 'no_column'
         WHEN value IS NULL THEN 'no_value'
         WHEN value < (SELECT max(value) FROM staged s WHERE s.passed_qa AND s.station_id = t.station_id
                         AND s.obs_date = t.obs_date AND s.element = t.element) THEN 'outdone'
         ELSE 'in_mart' END AS fate
  FROM typed t
)
SELECT element, fate, count(*)::BIGINT AS row_count FROM fates GROUP BY ALL"""
)
