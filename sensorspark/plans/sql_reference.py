"""Reference SQL (DuckDB dialect) of the queries whose result SQL can state.

Each statement reads views named after the landing tables (readings,
csv_lines, uploads, devices) and returns what the Spark job of the same
name returns; tests compare the two. NaN counts as NULL in measures, the
bucket origin is the UTC epoch, UNPIVOT keeps NULLs and split fractions are
doubles.
"""

from __future__ import annotations

CHANNEL_LIST = ", ".join(f"R{i}" for i in range(1, 15))

_CURRENT = """
cand AS (
  SELECT file, upload_id, ingested_at AS t FROM readings
  UNION ALL SELECT path, upload_id, uploaded_at FROM uploads WHERE format = 'typed'
),
win AS (
  SELECT file, upload_id FROM (
    SELECT file, upload_id, row_number() OVER (PARTITION BY file ORDER BY t DESC, upload_id DESC) AS rk FROM cand
  ) WHERE rk = 1
),
cur AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY r.upload_id, r.line_no ORDER BY r.upload_id) AS dk
    FROM readings r JOIN win USING (file, upload_id)
  ) WHERE dk = 1
)"""

_TIMED = _CURRENT + """,
timed AS (
  SELECT c.*,
    try_strptime(nullif(regexp_extract(file, '(\\d{8}_\\d{6})', 1), ''), '%Y%m%d_%H%M%S') AS start_ts
  FROM cur c
),
timed2 AS (
  SELECT * EXCLUDE (dk),
    CASE WHEN time_s IS NULL OR isnan(time_s) THEN NULL
         ELSE start_ts + to_milliseconds(CAST(trunc(CAST(time_s AS DECIMAL(18, 6)) * 1000) AS BIGINT)) END AS timestamp_raw
  FROM timed
)"""

def _exact_avg(x: str) -> str:
    """Bucket mean summed exactly (DECIMAL), so the order in which parallel
    threads add the rows cannot change its last bit."""
    return f"CAST(avg(CAST((CASE WHEN isnan({x}) THEN NULL ELSE {x} END) AS DECIMAL(38, 12))) AS DOUBLE)"


_WIDE_AGG = ",\n".join(
    [
        _exact_avg("co_ppm") + " AS co_mean",
        _exact_avg("humidity_rh") + " AS rh_mean",
        _exact_avg("temp_c") + " AS temp_mean",
        _exact_avg("flow_ml_min") + " AS flow_mean",
        _exact_avg("heater_v") + " AS heater_v_mean",
    ]
    + [_exact_avg(f"r{i}") + f" AS R{i}" for i in range(1, 15)]
)

_SERIES = _TIMED + f""",
wide5 AS (
  SELECT device_id, time_bucket(INTERVAL '5 minutes', timestamp_raw, TIMESTAMP '1970-01-01') AS t5,
  {_WIDE_AGG}
  FROM timed2 WHERE timestamp_raw IS NOT NULL GROUP BY ALL
),
rebased_wide AS (
  SELECT device_id,
    TIMESTAMP '2025-09-01' + to_seconds(300 * (row_number() OVER (PARTITION BY device_id ORDER BY t5) - 1)) AS timestamp_norm,
    t5, co_mean, rh_mean, temp_mean, flow_mean, heater_v_mean, {CHANNEL_LIST}
  FROM wide5
),
series AS (
  SELECT device_id, sensor_id, t5, co_mean, rh_mean, temp_mean, flow_mean, heater_v_mean, res_mean, timestamp_norm
  FROM (UNPIVOT rebased_wide ON {CHANNEL_LIST} INTO NAME sensor_id VALUE res_mean)
)"""

# Some versions of UNPIVOT drop NULL cells; rebuild the long form with an
# explicit cross product of channels instead.
_SERIES = _SERIES.replace(
    f"FROM (UNPIVOT rebased_wide ON {CHANNEL_LIST} INTO NAME sensor_id VALUE res_mean)",
    "FROM (SELECT w.*, ch.sensor_id, CASE ch.sensor_id "
    + " ".join(f"WHEN 'R{i}' THEN w.R{i}" for i in range(1, 15))
    + " END AS res_mean FROM rebased_wide w, (SELECT unnest(["
    + ", ".join(f"'R{i}'" for i in range(1, 15))
    + "]) AS sensor_id) ch)",
)

_INVALID = "(coalesce(rh_mean < 0 OR rh_mean > 100, false) OR coalesce(co_mean < 0, false) OR coalesce(heater_v_mean <= 0 OR heater_v_mean > 1.2, false) OR coalesce(res_mean <= 0, false))"
_CLEAN = "coalesce(rh_mean BETWEEN 0 AND 100 AND co_mean >= 0 AND temp_mean BETWEEN -30 AND 80 AND flow_mean > 0 AND heater_v_mean > 0 AND heater_v_mean <= 1.2 AND res_mean > 0, false)"

CURRENT_READINGS_SQL = "WITH" + _CURRENT + "\nSELECT * EXCLUDE (dk) FROM cur"

RUN_START_BY_FILE_SQL = """
SELECT path, max(device_id) AS device_id,
  try_strptime(nullif(regexp_extract(path, '(\\d{8}_\\d{6})', 1), ''), '%Y%m%d_%H%M%S') AS start_ts,
  count(*) AS n_uploads
FROM uploads GROUP BY path"""

TIMED_READINGS_SQL = "WITH" + _TIMED + "\nSELECT * FROM timed2"

RESAMPLE_5MIN_SQL = "WITH" + _SERIES + "\nSELECT * EXCLUDE (timestamp_norm) FROM series"

REBASE_SERIES_SQL = "WITH" + _SERIES + "\nSELECT * FROM series"

WIDE_TIMELINE_SQL = "WITH" + _SERIES + "\nSELECT * FROM rebased_wide"

SERIES_CATALOG_SQL = "WITH" + _SERIES + """
SELECT device_id, sensor_id, CAST(substr(sensor_id, 2) AS INTEGER) AS sensor_n, count(*) AS n_buckets,
  count(res_mean) AS n_present, min(t5) AS first_t5, max(t5) AS last_t5
FROM series GROUP BY device_id, sensor_id"""

QUALITY_AUDIT_SQL = "WITH" + _SERIES + f"""
SELECT device_id, count(*) AS n_rows,
  count(*) FILTER (WHERE co_mean IS NULL) AS null_co, count(*) FILTER (WHERE rh_mean IS NULL) AS null_rh,
  count(*) FILTER (WHERE temp_mean IS NULL) AS null_temp, count(*) FILTER (WHERE heater_v_mean IS NULL) AS null_heater,
  count(*) FILTER (WHERE res_mean IS NULL) AS null_res, count(*) FILTER (WHERE {_INVALID}) AS n_invalid
FROM series GROUP BY device_id"""

INVALID_BUCKETS_SQL = "WITH" + _SERIES + f"""
SELECT *, coalesce(rh_mean < 0 OR rh_mean > 100, false) AS rh_bad, coalesce(co_mean < 0, false) AS co_bad,
  coalesce(heater_v_mean <= 0 OR heater_v_mean > 1.2, false) AS heater_bad, coalesce(res_mean <= 0, false) AS res_bad
FROM series WHERE {_INVALID}"""

CLEAN_BUCKETS_SQL = "WITH" + _SERIES + f"\nSELECT * FROM series WHERE {_CLEAN}"

FLEET_SITE_QUALITY_SQL = "WITH" + _SERIES + f"""
SELECT lower(trim(d.site, ' \t\r\n')) AS site, count(*) AS n_rows,
  count(*) FILTER (WHERE {_INVALID}) AS n_invalid, count(*) FILTER (WHERE {_CLEAN}) AS n_clean,
  100.0 * count(*) FILTER (WHERE {_INVALID}) / count(*) AS invalid_pct,
  100.0 * count(*) FILTER (WHERE {_CLEAN}) / count(*) AS clean_pct
FROM series s JOIN devices d USING (device_id) GROUP BY 1"""

HEATER_THRESHOLD_SQL = "WITH" + _CURRENT + """
SELECT device_id, max((CASE WHEN isnan(heater_v) THEN NULL ELSE heater_v END)) AS max_heater_v,
  max((CASE WHEN isnan(heater_v) THEN NULL ELSE heater_v END)) * 0.6 AS threshold
FROM cur GROUP BY device_id"""

HIGH_HEATER_CO_TOTAL_SQL = "WITH" + _CURRENT + """,
thr AS (SELECT device_id, max((CASE WHEN isnan(heater_v) THEN NULL ELSE heater_v END)) * 0.6 AS threshold FROM cur GROUP BY device_id)
SELECT device_id, any_value(threshold) AS threshold,
  count(*) FILTER (WHERE (CASE WHEN isnan(heater_v) THEN NULL ELSE heater_v END) > threshold) AS n_rows,
  sum((CASE WHEN isnan(co_ppm) THEN NULL ELSE co_ppm END)) FILTER (WHERE (CASE WHEN isnan(heater_v) THEN NULL ELSE heater_v END) > threshold) AS total_co,
  avg((CASE WHEN isnan(co_ppm) THEN NULL ELSE co_ppm END)) FILTER (WHERE (CASE WHEN isnan(heater_v) THEN NULL ELSE heater_v END) > threshold) AS avg_co,
  max((CASE WHEN isnan(co_ppm) THEN NULL ELSE co_ppm END)) FILTER (WHERE (CASE WHEN isnan(heater_v) THEN NULL ELSE heater_v END) > threshold) AS max_co
FROM cur JOIN thr USING (device_id) GROUP BY device_id"""

_CHANNEL_LONG = "WITH" + _CURRENT + """,
lng AS (
  SELECT c.device_id, ch.sensor_id, CASE ch.sensor_id """ + " ".join(f"WHEN 'R{i}' THEN (CASE WHEN isnan(c.r{i}) THEN NULL ELSE c.r{i} END)" for i in range(1, 15)) + """ END AS v
  FROM cur c, (SELECT unnest([""" + ", ".join(f"'R{i}'" for i in range(1, 15)) + """]) AS sensor_id) ch
)"""

CHANNEL_MEAN_VARIANCE_SQL = _CHANNEL_LONG + """
SELECT device_id, sensor_id, CAST(substr(sensor_id, 2) AS INTEGER) AS sensor_n, count(v) AS n_values,
  avg(v) AS mean_res, var_samp(v) AS var_res
FROM lng GROUP BY device_id, sensor_id"""

SITE_CHANNEL_STATS_SQL = _CHANNEL_LONG + """
SELECT lower(trim(d.site, ' \t\r\n')) AS site, sensor_id, count(DISTINCT CASE WHEN v IS NOT NULL THEN l.device_id END) AS n_boards,
  count(v) AS n_values, avg(v) AS mean_res, var_samp(v) AS var_res
FROM lng l JOIN devices d USING (device_id) GROUP BY 1, 2"""

CONDITION_SHARE_TYPED_SQL = "WITH" + _CURRENT + """
SELECT device_id,
  count(*) FILTER (WHERE (CASE WHEN isnan(co_ppm) THEN NULL ELSE co_ppm END) > 10 AND (CASE WHEN isnan(humidity_rh) THEN NULL ELSE humidity_rh END) < 30) AS n_match,
  count(*) AS n_total,
  100.0 * count(*) FILTER (WHERE (CASE WHEN isnan(co_ppm) THEN NULL ELSE co_ppm END) > 10 AND (CASE WHEN isnan(humidity_rh) THEN NULL ELSE humidity_rh END) < 30) / count(*) AS pct
FROM cur GROUP BY device_id"""

R10_WINDOW_25MIN_MEANS_SQL = "WITH" + _SERIES + """
SELECT device_id, time_bucket(INTERVAL '25 minutes', timestamp_norm, TIMESTAMP '1970-01-01') AS t_start,
  time_bucket(INTERVAL '25 minutes', timestamp_norm, TIMESTAMP '1970-01-01') + INTERVAL '25 minutes' AS t_end,
  avg(co_mean) AS co_mean_25m, avg(rh_mean) AS rh_mean_25m
FROM series WHERE sensor_id = 'R10' GROUP BY 1, 2, 3"""

LATE_UPLOADS_REPORT_SQL = """
WITH u AS (
  SELECT *, try_strptime(nullif(regexp_extract(path, '(\\d{8}_\\d{6})', 1), ''), '%Y%m%d_%H%M%S') AS start_ts FROM uploads
)
SELECT upload_id, path, device_id, start_ts, uploaded_at,
  (epoch_us(uploaded_at) - epoch_us(start_ts)) / 3600e6 AS delay_hours
FROM u WHERE start_ts IS NOT NULL AND (epoch_us(uploaded_at) - epoch_us(start_ts)) / 3600e6 > 48"""

RUN_INVENTORY_SQL = "WITH" + _TIMED + """
SELECT file, max(device_id) AS device_id, any_value(start_ts) AS start_ts, count(*) AS n_rows,
  min((CASE WHEN isnan(time_s) THEN NULL ELSE time_s END)) AS min_time_s, max((CASE WHEN isnan(time_s) THEN NULL ELSE time_s END)) AS max_time_s,
  any_value(start_ts) + to_milliseconds(CAST(trunc(CAST(max((CASE WHEN isnan(time_s) THEN NULL ELSE time_s END)) AS DECIMAL(18, 6)) * 1000) AS BIGINT)) AS end_ts
FROM timed GROUP BY file"""

DEVICE_DAILY_SUMMARY_SQL = "WITH" + _TIMED + """
SELECT device_id, CAST(timestamp_raw AS DATE) AS day, count(*) AS n_rows, count(DISTINCT file) AS n_files,
  avg((CASE WHEN isnan(co_ppm) THEN NULL ELSE co_ppm END)) AS co_avg, avg((CASE WHEN isnan(humidity_rh) THEN NULL ELSE humidity_rh END)) AS rh_avg,
  avg((CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END)) AS temp_avg
FROM timed2 WHERE timestamp_raw IS NOT NULL GROUP BY 1, 2"""

ROWS_AFTER_RETIREMENT_SQL = "WITH" + _TIMED + """
SELECT t.device_id, any_value(d.retired_at) AS retired_at, count(*) AS n_rows,
  min(timestamp_raw) AS first_ts, max(timestamp_raw) AS last_ts
FROM timed2 t JOIN devices d USING (device_id)
WHERE d.retired_at IS NOT NULL AND t.timestamp_raw > d.retired_at GROUP BY t.device_id"""

CLOCK_RESET_FILES_SQL = "WITH" + _CURRENT + """,
t AS (
  SELECT file, device_id, line_no, (CASE WHEN isnan(time_s) THEN NULL ELSE time_s END) AS ts FROM cur WHERE (CASE WHEN isnan(time_s) THEN NULL ELSE time_s END) IS NOT NULL
),
l AS (SELECT *, lag(ts) OVER (PARTITION BY file ORDER BY line_no) AS prev FROM t)
SELECT file, max(device_id) AS device_id, count(*) AS n_resets, min(line_no) AS first_reset_line
FROM l WHERE ts < prev GROUP BY file"""

HEATER_PHASE_FEATURES_SQL = "WITH" + _TIMED + """,
numbered AS (
  SELECT *, heater_v >= 0.55 AS high, row_number() OVER (PARTITION BY file ORDER BY line_no)
    - row_number() OVER (PARTITION BY file, heater_v >= 0.55 ORDER BY line_no) AS island
  FROM timed2 WHERE heater_v IS NOT NULL AND NOT isnan(heater_v)
),
phases AS (
  SELECT file, high, min(device_id) AS device_id, min(line_no) AS first_line, max(line_no) AS last_line, count(*) AS n_rows,
    """ + ", ".join(f"avg({c}) FILTER (WHERE NOT isnan({c})) AS {n}" for c, n in [("co_ppm", "co_avg"), ("humidity_rh", "rh_avg"), *((f"r{i}", f"R{i}_mean") for i in range(1, 15))]) + """
  FROM numbered GROUP BY file, high, island
)
SELECT p.file, row_number() OVER (PARTITION BY p.file ORDER BY first_line) - 1 AS phase_no, p.device_id,
  CASE WHEN high THEN 'high' ELSE 'low' END AS phase, first_line, last_line, t.timestamp_raw AS start_at, n_rows, co_avg, rh_avg,
  """ + ", ".join(f"R{i}_mean AS R{i}" for i in range(1, 15)) + """
FROM phases p JOIN timed2 t ON t.file = p.file AND t.line_no = p.first_line"""

DUPLICATE_ROWS_REPORT_SQL = "WITH" + _CURRENT.replace("cur AS (", "cur_unused AS (") + """,
lines AS (SELECT DISTINCT device_id, file, upload_id, line_no FROM readings)
SELECT r.device_id, r.n_rows, r.n_rows - l.n_lines AS n_exact_dups, l.n_files, l.n_reup AS n_reuploaded_files, coalesce(s.n_sup, 0) AS n_superseded_rows
FROM (SELECT device_id, count(*) AS n_rows FROM readings GROUP BY 1) r
JOIN (SELECT device_id, count(*) AS n_lines, count(DISTINCT file) AS n_files,
        (SELECT count(*) FROM (SELECT file FROM lines x WHERE x.device_id = lines.device_id GROUP BY file HAVING count(DISTINCT upload_id) > 1)) AS n_reup
      FROM lines GROUP BY device_id) l USING (device_id)
LEFT JOIN (SELECT device_id, count(*) AS n_sup FROM lines WHERE (file, upload_id) NOT IN (SELECT (file, upload_id) FROM win) GROUP BY 1) s USING (device_id)"""

SPLIT_COUNTS_SQL = "WITH" + _SERIES + """,
lagged AS (
  SELECT *, lead(res_mean) OVER w AS y_next, lag(res_mean, 1) OVER w AS l1, lag(res_mean, 2) OVER w AS l2,
    lag(res_mean, 3) OVER w AS l3, lag(res_mean, 6) OVER w AS l6, lag(res_mean, 12) OVER w AS l12
  FROM series WINDOW w AS (PARTITION BY device_id, sensor_id ORDER BY timestamp_norm)
),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY device_id, sensor_id ORDER BY timestamp_norm) AS rn,
    count(*) OVER (PARTITION BY device_id, sensor_id) AS n
  FROM lagged WHERE y_next IS NOT NULL AND l1 IS NOT NULL AND l2 IS NOT NULL AND l3 IS NOT NULL AND l6 IS NOT NULL
    AND l12 IS NOT NULL AND res_mean IS NOT NULL AND co_mean IS NOT NULL AND rh_mean IS NOT NULL AND temp_mean IS NOT NULL
    AND flow_mean IS NOT NULL AND heater_v_mean IS NOT NULL
),
split AS (
  SELECT *, CASE WHEN rn <= floor(n * CAST(0.7 AS DOUBLE)) THEN 'train'
                 WHEN rn <= floor(n * CAST(0.9 AS DOUBLE)) THEN 'val' ELSE 'test' END AS split
  FROM kept
)
SELECT device_id, sensor_id, split, count(*) AS n_rows FROM split GROUP BY ALL"""

PERSISTENCE_METRICS_SQL = SPLIT_COUNTS_SQL.replace(
    "SELECT device_id, sensor_id, split, count(*) AS n_rows FROM split GROUP BY ALL",
    """SELECT device_id, sensor_id, 'persistence' AS model, count(*) AS n_test,
  avg(abs(res_mean - y_next)) AS mae, sqrt(avg((res_mean - y_next) ^ 2)) AS rmse,
  avg(abs(res_mean - y_next) / greatest(abs(y_next), 1e-9)) AS mape,
  1 - sum((res_mean - y_next) ^ 2) / greatest(var_pop(y_next) * count(*), 1e-9) AS r2
FROM split WHERE split = 'test' GROUP BY device_id, sensor_id""",
)


CHANNEL_BASELINE_DRIFT_SQL = "WITH" + _SERIES + """,
d AS (
  SELECT device_id, sensor_id, res_mean,
    (epoch_us(t5) - min(epoch_us(t5)) OVER (PARTITION BY device_id, sensor_id)) / 86400e6 AS dd
  FROM series WHERE res_mean IS NOT NULL
)
SELECT device_id, sensor_id, count(*) AS n_buckets, max(dd) - min(dd) AS span_days,
  CASE WHEN count(*) >= 2 AND var_pop(dd) > 0 THEN covar_pop(dd, res_mean) / var_pop(dd) END AS slope_per_day
FROM d GROUP BY device_id, sensor_id"""


# Text lines: white space of any kind is trimmed, a field is a number only
# when it is a decimal literal, and copies of a line are identical.
_WS = "' \t\r\n\x0b\x0c'"
_NUM = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _number(x: str) -> str:
    t = f"trim({x}, {_WS})"
    return f"(CASE WHEN regexp_full_match({t}, {_NUM}) THEN TRY_CAST({t} AS DOUBLE) END)"


_CURRENT_TEXT = """
tw AS (
  SELECT file, upload_id FROM (
    SELECT file, upload_id, row_number() OVER (PARTITION BY file ORDER BY t DESC, upload_id DESC) AS rk
    FROM (SELECT DISTINCT file, upload_id, ingested_at AS t FROM csv_lines)
  ) WHERE rk = 1
),
ctext AS (
  SELECT DISTINCT c.upload_id, c.file, c.line_no, c.line FROM csv_lines c JOIN tw USING (file, upload_id)
  WHERE NOT starts_with(c.line, 'Time')
),
fields AS (SELECT upload_id, line, string_split(line, ',') AS f FROM ctext)"""

HUMID_HIGH_CO_SHARE_SQL = "WITH" + _CURRENT_TEXT + f"""
SELECT u.device_id,
  count(*) FILTER (WHERE len(f) >= 3 AND {_number('f[2]')} > 10 AND {_number('f[3]')} < 30) AS n_match,
  count(*) AS n_total,
  100.0 * count(*) FILTER (WHERE len(f) >= 3 AND {_number('f[2]')} > 10 AND {_number('f[3]')} < 30) / count(*) AS pct
FROM fields JOIN uploads u USING (upload_id) GROUP BY u.device_id"""

MAX_DIVIDER_RESISTANCE_BY_VOLTAGE_SQL = "WITH" + _CURRENT_TEXT + f""",
v AS (
  SELECT CAST(round(CAST({_number('f[6]')} AS DECIMAL(18, 6)), 2) AS DOUBLE) AS heater_v
  FROM fields WHERE len(f) > 5 AND {_number('f[6]')} IS NOT NULL
)
SELECT heater_v, max((5.0 - heater_v) / heater_v * 1000000.0) AS max_r, count(*) AS n_lines
FROM v WHERE heater_v <> 0 GROUP BY heater_v"""

QUARANTINE_BAD_LINES_SQL = f"""
WITH d AS (SELECT DISTINCT upload_id, line_no, file, line FROM csv_lines),
f AS (SELECT *, string_split(line, ',') AS f FROM d),
r AS (
  SELECT upload_id, line_no, file, line, CAST(len(f) AS INTEGER) AS n_fields,
    CASE WHEN trim(line, {_WS}) = '' THEN 'blank'
         WHEN starts_with(line, 'Time') THEN 'header'
         WHEN starts_with(line, '#') THEN 'comment'
         WHEN len(f) < 20 THEN 'short'
         WHEN len(f) > 20 THEN 'long'
         WHEN len(list_filter(f, lambda x: trim(x, {_WS}) <> '' AND NOT regexp_full_match(trim(x, {_WS}), {_NUM}))) > 0 THEN 'bad_field'
    END AS reason
  FROM f
)
SELECT upload_id, line_no, file, reason, n_fields, line FROM r WHERE reason IS NOT NULL"""


FILE_INGEST_RECONCILIATION_SQL = f"""
WITH t_line AS (SELECT upload_id, line_no, count(*) AS c FROM readings GROUP BY 1, 2),
typed AS (SELECT upload_id, sum(c) AS t_landed, count(*) AS t_distinct FROM t_line GROUP BY 1),
x_line AS (SELECT upload_id, line_no, any_value(line) AS line, count(*) AS c FROM csv_lines GROUP BY 1, 2),
x_f AS (SELECT *, string_split(line, ',') AS f FROM x_line),
x_kind AS (
  SELECT upload_id, c,
    CASE WHEN trim(line, {_WS}) = '' THEN 'blank' WHEN starts_with(line, 'Time') THEN 'header'
         WHEN starts_with(line, '#') THEN 'comment' ELSE 'data' END AS kind,
    CASE WHEN trim(line, {_WS}) = '' OR starts_with(line, 'Time') OR starts_with(line, '#') THEN NULL
         WHEN len(f) <> 20 THEN 'bad'
         WHEN len(list_filter(f, lambda x: trim(x, {_WS}) <> '' AND NOT regexp_full_match(trim(x, {_WS}), {_NUM}))) > 0 THEN 'bad'
    END AS reason
  FROM x_f
),
text AS (
  SELECT upload_id, sum(c) AS x_landed, count(*) AS x_distinct, count(*) FILTER (WHERE kind = 'data') AS x_data,
    count(*) FILTER (WHERE reason = 'bad') AS x_quarantined
  FROM x_kind GROUP BY 1
),
sup AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY uploaded_at DESC, upload_id DESC) > 1 AS superseded FROM uploads
)
SELECT u.upload_id, u.path, u.format,
  CAST(coalesce(CASE WHEN u.format = 'text' THEN x.x_landed ELSE t.t_landed END, 0) AS BIGINT) AS n_landed,
  CAST(coalesce(CASE WHEN u.format = 'text' THEN x.x_distinct ELSE t.t_distinct END, 0) AS BIGINT) AS n_distinct,
  CAST(coalesce(CASE WHEN u.format = 'text' THEN x.x_data ELSE t.t_distinct END, 0) AS BIGINT) AS n_data,
  CAST(coalesce(CASE WHEN u.format = 'text' THEN x.x_quarantined END, 0) AS BIGINT) AS n_quarantined,
  u.superseded
FROM sup u LEFT JOIN typed t USING (upload_id) LEFT JOIN text x USING (upload_id)"""


HEATER_PHASE_MEDIAN_SQL = "WITH" + _SERIES + """
SELECT device_id, median(heater_v_mean) AS median_heater_v FROM rebased_wide GROUP BY device_id"""

CHANNEL_DROPOUT_SPANS_SQL = "WITH" + _SERIES + """,
g AS (
  SELECT device_id, sensor_id, t5, res_mean,
    row_number() OVER (PARTITION BY device_id, sensor_id ORDER BY t5)
      - row_number() OVER (PARTITION BY device_id, sensor_id, res_mean IS NULL ORDER BY t5) AS grp
  FROM series
)
SELECT device_id, sensor_id, min(t5) AS first_t5, max(t5) AS last_t5, count(*) AS n_buckets
FROM g WHERE res_mean IS NULL GROUP BY device_id, sensor_id, grp"""


_PRESENT = "list_filter([" + CHANNEL_LIST + "], lambda x: x IS NOT NULL)"

_FEATURES = _SERIES + f""",
med AS (SELECT device_id, median(heater_v_mean) AS m FROM rebased_wide GROUP BY device_id),
feat AS (
  SELECT w.*,
    w.temp_mean - lag(w.temp_mean) OVER (PARTITION BY w.device_id ORDER BY w.timestamp_norm) AS temp_diff,
    CASE WHEN w.heater_v_mean >= med.m THEN 'high' ELSE 'low' END AS heater_phase,
    list_avg({_PRESENT}) AS r_mean14,
    avg(w.co_mean) OVER (PARTITION BY w.device_id ORDER BY w.timestamp_norm ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS co_roll_25m,
    list_stddev_samp({_PRESENT}) AS r_std14,
    CAST(len({_PRESENT}) AS INTEGER) AS n_sensors
  FROM rebased_wide w LEFT JOIN med ON w.device_id = med.device_id
)"""

FEATURE_TIMELINE_SQL = "WITH" + _FEATURES + "\nSELECT * FROM feat"

OUTAGE_TICKS_SQL = "WITH" + _FEATURES + """
SELECT device_id, timestamp_norm, t5, co_mean, rh_mean, temp_mean, flow_mean, heater_v_mean FROM feat WHERE n_sensors = 0"""

HEATER_PHASE_STATS_SQL = "WITH" + _FEATURES + """
SELECT device_id, heater_phase, count(*) AS n_ticks, avg(r_mean14) AS r_mean14_avg FROM feat GROUP BY 1, 2"""

REGULAR_GRID_TIMELINE_SQL = "WITH" + _SERIES + f""",
b AS (SELECT device_id, min(t5) AS lo, max(t5) AS hi FROM rebased_wide GROUP BY device_id),
g AS (SELECT device_id, unnest(generate_series(lo, hi, INTERVAL '5 minutes')) AS t5 FROM b)
SELECT g.device_id, g.t5, w.device_id IS NOT NULL AS present,
  w.co_mean, w.rh_mean, w.temp_mean, w.flow_mean, w.heater_v_mean, """ + ", ".join(f"w.R{i}" for i in range(1, 15)) + """
FROM g LEFT JOIN rebased_wide w ON g.device_id = w.device_id AND g.t5 = w.t5"""

_NEXT = ", ".join(f"lead(R{i}) OVER (PARTITION BY device_id ORDER BY timestamp_norm) AS next_R{i}" for i in range(1, 15))
_MO_COLS = ["co_mean", "rh_mean", "temp_mean", "flow_mean", "heater_v_mean"] + [f"R{i}" for i in range(1, 15)] + [f"next_R{i}" for i in range(1, 15)]

_MULTI = _SERIES + f""",
mo_all AS (
  SELECT device_id, timestamp_norm, co_mean, rh_mean, temp_mean, flow_mean, heater_v_mean, {CHANNEL_LIST}, {_NEXT}
  FROM rebased_wide
),
mo AS (SELECT * FROM mo_all WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in _MO_COLS) + """),
mo_split AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY timestamp_norm) AS rn,
    count(*) OVER (PARTITION BY device_id) AS n FROM mo
),
tsplit AS (
  SELECT *, CASE WHEN rn <= floor(n * CAST(0.7 AS DOUBLE)) THEN 'train'
                 WHEN rn <= floor(n * CAST(0.9 AS DOUBLE)) THEN 'val' ELSE 'test' END AS split,
    rn - 1 - CASE WHEN rn <= floor(n * CAST(0.7 AS DOUBLE)) THEN 0
                  WHEN rn <= floor(n * CAST(0.9 AS DOUBLE)) THEN floor(n * CAST(0.7 AS DOUBLE))
                  ELSE floor(n * CAST(0.9 AS DOUBLE)) END AS pos
  FROM mo_split
)"""

MULTI_OUTPUT_TARGETS_SQL = "WITH" + _MULTI + "\nSELECT * FROM mo"

TIMELINE_SPLIT_SQL = "WITH" + _MULTI + "\nSELECT device_id, timestamp_norm, split, CAST(pos AS BIGINT) AS pos FROM tsplit"

SUPERVISED_TABLE_SQL = SPLIT_COUNTS_SQL.replace(
    "SELECT device_id, sensor_id, split, count(*) AS n_rows FROM split GROUP BY ALL",
    """SELECT device_id, sensor_id, timestamp_norm, t5, co_mean, rh_mean, temp_mean, flow_mean, heater_v_mean, res_mean,
  l1 AS res_lag1, l2 AS res_lag2, l3 AS res_lag3, l6 AS res_lag6, l12 AS res_lag12, y_next, split FROM split""",
)

TRAIN_ZSCORE_STATS_SQL = SPLIT_COUNTS_SQL.replace(
    "SELECT device_id, sensor_id, split, count(*) AS n_rows FROM split GROUP BY ALL",
    """SELECT device_id, sensor_id, feature, count(*) AS n_train, avg(v) AS mean, stddev_samp(v) AS std
FROM (UNPIVOT (SELECT device_id, sensor_id, co_mean, rh_mean, temp_mean, flow_mean, heater_v_mean, res_mean,
                 l1 AS res_lag1, l2 AS res_lag2, l3 AS res_lag3, l6 AS res_lag6, l12 AS res_lag12 FROM split WHERE split = 'train')
      ON co_mean, rh_mean, temp_mean, flow_mean, heater_v_mean, res_mean, res_lag1, res_lag2, res_lag3, res_lag6, res_lag12
      INTO NAME feature VALUE v)
GROUP BY device_id, sensor_id, feature""",
)


_WINSOR = _SERIES + f""",
clean AS (SELECT * FROM series WHERE {_CLEAN}),
mv AS (UNPIVOT (SELECT co_mean, rh_mean, temp_mean, flow_mean, heater_v_mean, res_mean FROM clean) ON co_mean, rh_mean, temp_mean, flow_mean, heater_v_mean, res_mean INTO NAME measure VALUE v),
rk AS (
  SELECT measure, v, row_number() OVER (PARTITION BY measure ORDER BY v) AS rn, count(*) OVER (PARTITION BY measure) AS n
  FROM mv WHERE v IS NOT NULL
),
bounds AS (
  SELECT measure, max(v) FILTER (WHERE rn = (n + 99) // 100) AS lo, max(v) FILTER (WHERE rn = (99 * n + 99) // 100) AS hi
  FROM rk GROUP BY measure
),
bw AS (SELECT """ + ", ".join(
    f"max(lo) FILTER (WHERE measure = '{m}') AS {m}_lo, max(hi) FILTER (WHERE measure = '{m}') AS {m}_hi"
    for m in ["co_mean", "rh_mean", "temp_mean", "flow_mean", "heater_v_mean", "res_mean"]
) + """ FROM bounds),
wins AS (
  SELECT device_id, sensor_id, t5, """ + ", ".join(
    f"CASE WHEN {m} < {m}_lo THEN {m}_lo WHEN {m} > {m}_hi THEN {m}_hi ELSE {m} END AS {m}"
    for m in ["co_mean", "rh_mean", "temp_mean", "flow_mean", "heater_v_mean", "res_mean"]
) + """, timestamp_norm
  FROM clean, bw
)"""

WINSOR_BOUNDS_SQL = "WITH" + _WINSOR + "\nSELECT measure, lo, hi FROM bounds"

WINSORIZE_BUCKETS_SQL = "WITH" + _WINSOR + "\nSELECT * FROM wins"

HISTOGRAMS_SQL = "WITH" + _WINSOR + """,
hv AS (UNPIVOT (SELECT co_mean, temp_mean, heater_v_mean FROM wins) ON co_mean, temp_mean, heater_v_mean INTO NAME measure VALUE value),
rg AS (
  SELECT measure,
    CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
    CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM hv WHERE value IS NOT NULL GROUP BY measure
),
wd AS (SELECT measure, lo, (hi - lo) / 30 AS w FROM rg),
asg AS (
  SELECT hv.measure, CAST(len(list_filter(range(1, 30), lambda e: hv.value >= wd.lo + e * wd.w)) AS INTEGER) AS bin
  FROM hv JOIN wd USING (measure) WHERE hv.value IS NOT NULL
),
cnt AS (SELECT measure, bin, count(*) AS c FROM asg GROUP BY ALL),
grid AS (SELECT measure, lo, w, CAST(unnest(range(0, 30)) AS INTEGER) AS bin FROM wd)
SELECT g.measure, g.bin, g.lo + g.bin * g.w AS lo, g.lo + (g.bin + 1) * g.w AS hi, CAST(coalesce(c.c, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN cnt c ON g.measure = c.measure AND g.bin = c.bin"""

BOX_STATS_BY_SENSOR_SQL = "WITH" + _WINSOR + """,
q AS (
  SELECT device_id, sensor_id, count(*) AS n, quantile_cont(res_mean, 0.25) AS q1, quantile_cont(res_mean, 0.5) AS median,
    quantile_cont(res_mean, 0.75) AS q3
  FROM wins WHERE res_mean IS NOT NULL GROUP BY device_id, sensor_id
)
SELECT q.device_id, q.sensor_id, any_value(q.n) AS n, any_value(q.q1) AS q1, any_value(q.median) AS median, any_value(q.q3) AS q3,
  min(w.res_mean) FILTER (WHERE w.res_mean >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
  max(w.res_mean) FILTER (WHERE w.res_mean <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi,
  count(*) FILTER (WHERE w.res_mean < q.q1 - 1.5 * (q.q3 - q.q1) OR w.res_mean > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN wins w ON q.device_id = w.device_id AND q.sensor_id = w.sensor_id AND w.res_mean IS NOT NULL
GROUP BY q.device_id, q.sensor_id"""


def _corr(x: str, y: str, n: str, r: str) -> str:
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    xs, ys = f"CASE WHEN {both} THEN {x} END", f"CASE WHEN {both} THEN {y} END"
    return (
        f"count(*) FILTER (WHERE {both}) AS {n}, "
        f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND var_pop({xs}) > 0 AND var_pop({ys}) > 0 THEN corr({xs}, {ys}) END AS {r}"
    )


RESISTANCE_RESPONSE_TO_CO_SQL = "WITH" + _WINSOR + f"""
SELECT device_id, sensor_id, {_corr('res_mean', 'co_mean', 'n_co', 'corr_co')}, {_corr('res_mean', 'rh_mean', 'n_rh', 'corr_rh')}
FROM wins GROUP BY device_id, sensor_id"""

_SCALE_COLS = ["co_mean", "rh_mean", "temp_mean", "flow_mean", "heater_v_mean"] + [f"R{i}" for i in range(1, 15)] + [f"next_R{i}" for i in range(1, 15)]

SCALE_SPLITS_SQL = "WITH" + _MULTI + """,
u AS (UNPIVOT (SELECT device_id, """ + ", ".join(_SCALE_COLS) + """ FROM tsplit WHERE split = 'train')
      ON """ + ", ".join(_SCALE_COLS) + """ INTO NAME col VALUE v)
SELECT device_id, CASE WHEN starts_with(col, 'next_') THEN 'target' ELSE 'input' END AS role, col AS "column",
  avg(v) AS mean, CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS scale
FROM u GROUP BY device_id, col"""

_PERSIST = _MULTI + """,
te AS (SELECT *, count(*) OVER (PARTITION BY device_id) AS m FROM tsplit WHERE split = 'test'),
sc AS (SELECT * FROM te WHERE pos >= 143 AND pos <= m - 2),
pe AS (""" + " UNION ALL ".join(
    f"SELECT device_id, timestamp_norm, 'R{i}' AS sensor_id, next_R{i} AS y, R{i} AS yhat FROM sc" for i in range(1, 15)
) + """),
pm AS (
  SELECT device_id, sensor_id, count(*) AS n_rows, avg(abs(yhat - y)) AS mae, sqrt(avg((yhat - y) ^ 2)) AS rmse,
    avg(abs(yhat - y) / greatest(abs(y), 1e-9)) AS mape,
    1 - sum((y - yhat) ^ 2) / greatest(var_pop(y) * count(*), 1e-9) AS r2
  FROM pe GROUP BY device_id, sensor_id
)"""

PERSISTENCE_CHANNEL_METRICS_SQL = "WITH" + _PERSIST + "\nSELECT * FROM pm"

PERSISTENCE_BASELINE_RMSE_SQL = "WITH" + _PERSIST + "\nSELECT device_id, max(n_rows) AS n_rows, avg(rmse) AS rmse_mean FROM pm GROUP BY device_id"

SEGMENT_MEAN_VS_CO_ROLL_SQL = "WITH" + _FEATURES + """,
sg AS (
  SELECT device_id, timestamp_norm, r_mean14, co_roll_25m,
    row_number() OVER (PARTITION BY device_id ORDER BY timestamp_norm) - 1 AS pos
  FROM feat WHERE r_mean14 IS NOT NULL AND co_roll_25m IS NOT NULL
)
SELECT device_id, CAST(pos AS BIGINT) AS pos, timestamp_norm, r_mean14, co_roll_25m FROM sg WHERE pos >= 2000 AND pos < 2600"""

_FIELDS = ["time_s", "co_ppm", "humidity_rh", "temp_c", "flow_ml_min", "heater_v"] + [f"r{i}" for i in range(1, 15)]

INGEST_CSV_TEXT_LOGS_SQL = f"""
WITH d AS (SELECT DISTINCT upload_id, file, line_no, line, ingested_at FROM csv_lines),
dl AS (
  SELECT *, string_split(line, ',') AS f FROM d
  WHERE trim(line, {_WS}) <> '' AND NOT starts_with(line, 'Time') AND NOT starts_with(line, '#')
)
SELECT u.device_id, dl.upload_id, dl.file, dl.line_no, dl.ingested_at, """ + ", ".join(
    f"{_number(f'f[{i + 1}]')} AS {n}" for i, n in enumerate(_FIELDS)
) + """
FROM dl LEFT JOIN uploads u ON dl.upload_id = u.upload_id"""

_ACF = _SERIES + """,
av AS (SELECT device_id, sensor_id, t5, res_mean AS x FROM series WHERE res_mean IS NOT NULL AND NOT isnan(res_mean)),
st AS (SELECT device_id, sensor_id, count(*) AS n, avg(x) AS m, max(x) = min(x) AS flat FROM av GROUP BY 1, 2),
ev AS (
  SELECT av.device_id, av.sensor_id, row_number() OVER (PARTITION BY av.device_id, av.sensor_id ORDER BY t5) AS rn, x - m AS e
  FROM av JOIN st ON av.device_id = st.device_id AND av.sensor_id = st.sensor_id
),
den AS (SELECT device_id, sensor_id, sum(e * e) AS d FROM ev GROUP BY 1, 2),
num AS (
  SELECT a.device_id, a.sensor_id, a.rn - b.rn AS lag, sum(a.e * b.e) AS num
  FROM ev a JOIN ev b ON a.device_id = b.device_id AND a.sensor_id = b.sensor_id AND a.rn - b.rn BETWEEN 1 AND 144
  GROUP BY 1, 2, 3
),
ac AS (
  SELECT num.device_id, num.sensor_id, num.lag, st.n, CASE WHEN st.flat THEN NULL ELSE num.num / den.d END AS acf
  FROM num JOIN den ON num.device_id = den.device_id AND num.sensor_id = den.sensor_id
  JOIN st ON num.device_id = st.device_id AND num.sensor_id = st.sensor_id
),
ci AS (
  SELECT *, CASE WHEN acf IS NOT NULL THEN 1.959964 * sqrt((1 + 2 * coalesce(sum(acf * acf) OVER (
    PARTITION BY device_id, sensor_id ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) END AS half
  FROM ac
),
acf_out AS (
  SELECT device_id, sensor_id, CAST(lag AS INTEGER) AS lag, CAST(n AS BIGINT) AS n, acf, acf - half AS ci_lo, acf + half AS ci_hi FROM ci
)"""

ACF_BY_SERIES_SQL = "WITH" + _ACF + "\nSELECT * FROM acf_out"

MEMORY_LENGTH_SQL = "WITH" + _ACF + """
SELECT device_id, sensor_id, CAST(max(lag) FILTER (WHERE ci_lo > 0 OR ci_hi < 0) AS INTEGER) AS max_lag,
  CAST(5 * max(lag) FILTER (WHERE ci_lo > 0 OR ci_hi < 0) AS INTEGER) AS memory_minutes
FROM acf_out GROUP BY device_id, sensor_id"""


_FIRST_ARRIVED = """
fa AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT r.*, row_number() OVER (PARTITION BY file, line_no ORDER BY ingested_at, upload_id) AS k FROM readings r
  ) WHERE k = 1
)"""

STREAM_CONDITION_COUNTS_SQL = "WITH" + _FIRST_ARRIVED + """
SELECT device_id, count(*) AS n_rows,
  count(*) FILTER (WHERE (CASE WHEN isnan(co_ppm) THEN NULL ELSE co_ppm END) > 10
                     AND (CASE WHEN isnan(humidity_rh) THEN NULL ELSE humidity_rh END) < 30) AS n_match,
  100.0 * count(*) FILTER (WHERE (CASE WHEN isnan(co_ppm) THEN NULL ELSE co_ppm END) > 10
                     AND (CASE WHEN isnan(humidity_rh) THEN NULL ELSE humidity_rh END) < 30) / count(*) AS pct
FROM fa GROUP BY device_id"""

_STREAM_SERIES = "WITH" + _FIRST_ARRIVED + f""",
ft AS (
  SELECT *, try_strptime(nullif(regexp_extract(file, '(\\d{{8}}_\\d{{6}})', 1), ''), '%Y%m%d_%H%M%S') AS start_ts FROM fa
),
ft2 AS (
  SELECT *, CASE WHEN time_s IS NULL OR isnan(time_s) THEN NULL
                 ELSE start_ts + to_milliseconds(CAST(trunc(CAST(time_s AS DECIMAL(18, 6)) * 1000) AS BIGINT)) END AS timestamp_raw
  FROM ft
),
ontime AS (
  SELECT * FROM ft2 WHERE timestamp_raw IS NOT NULL
    AND ingested_at <= time_bucket(INTERVAL '5 minutes', timestamp_raw, TIMESTAMP '1970-01-01') + INTERVAL '5 minutes' + INTERVAL '48 hours'
),
sw AS (
  SELECT device_id, time_bucket(INTERVAL '5 minutes', timestamp_raw, TIMESTAMP '1970-01-01') AS t5, {_WIDE_AGG}
  FROM ontime GROUP BY ALL
),
sl AS (
  SELECT w.device_id, ch.sensor_id, w.t5, w.co_mean, w.rh_mean, w.temp_mean, w.flow_mean, w.heater_v_mean,
    CASE ch.sensor_id """ + " ".join(f"WHEN 'R{i}' THEN w.R{i}" for i in range(1, 15)) + """ END AS res_mean
  FROM sw w, (SELECT unnest([""" + ", ".join(f"'R{i}'" for i in range(1, 15)) + """]) AS sensor_id) ch
)"""

STREAM_RESAMPLE_5MIN_SQL = _STREAM_SERIES + "\nSELECT * FROM sl"

STREAM_QUALITY_ALERTS_SQL = _STREAM_SERIES + f"""
SELECT device_id, sensor_id, t5, coalesce(rh_mean < 0 OR rh_mean > 100, false) AS rh_bad, coalesce(co_mean < 0, false) AS co_bad,
  coalesce(heater_v_mean <= 0 OR heater_v_mean > 1.2, false) AS heater_bad, coalesce(res_mean <= 0, false) AS res_bad
FROM sl WHERE {_INVALID}"""

INTERPOLATE_MEAN_SERIES_SQL = "WITH" + _FEATURES + """,
fm AS (SELECT device_id, timestamp_norm, r_mean14, epoch_us(timestamp_norm) / 1e6 AS t FROM feat),
nb AS (
  SELECT *,
    last_value(r_mean14 IGNORE NULLS) OVER (PARTITION BY device_id ORDER BY timestamp_norm ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
    last_value(CASE WHEN r_mean14 IS NOT NULL THEN t END IGNORE NULLS) OVER (PARTITION BY device_id ORDER BY timestamp_norm ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt,
    first_value(r_mean14 IGNORE NULLS) OVER (PARTITION BY device_id ORDER BY timestamp_norm ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv,
    first_value(CASE WHEN r_mean14 IS NOT NULL THEN t END IGNORE NULLS) OVER (PARTITION BY device_id ORDER BY timestamp_norm ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nt
  FROM fm
)
SELECT device_id, timestamp_norm, r_mean14,
  CASE WHEN r_mean14 IS NOT NULL THEN r_mean14 WHEN pv IS NULL THEN NULL WHEN nv IS NULL THEN pv
       ELSE pv + (nv - pv) * (t - pt) / (nt - pt) END AS r_mean14_filled
FROM nb"""


WRITE_PARTITIONED_SERIES_SQL = "WITH" + _SERIES + """
SELECT device_id, CAST(t5 AS DATE) AS day, sensor_id, t5, co_mean, rh_mean, temp_mean, flow_mean, heater_v_mean, res_mean,
  timestamp_norm
FROM series"""


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    return {
        "current_readings": CURRENT_READINGS_SQL,
        "run_start_by_file": RUN_START_BY_FILE_SQL,
        "timed_readings": TIMED_READINGS_SQL,
        "resample_5min": RESAMPLE_5MIN_SQL,
        "rebase_series": REBASE_SERIES_SQL,
        "wide_timeline": WIDE_TIMELINE_SQL,
        "series_catalog": SERIES_CATALOG_SQL,
        "quality_audit": QUALITY_AUDIT_SQL,
        "invalid_buckets": INVALID_BUCKETS_SQL,
        "clean_buckets": CLEAN_BUCKETS_SQL,
        "fleet_site_quality": FLEET_SITE_QUALITY_SQL,
        "heater_threshold": HEATER_THRESHOLD_SQL,
        "high_heater_co_total": HIGH_HEATER_CO_TOTAL_SQL,
        "channel_mean_variance": CHANNEL_MEAN_VARIANCE_SQL,
        "site_channel_stats": SITE_CHANNEL_STATS_SQL,
        "condition_share_typed": CONDITION_SHARE_TYPED_SQL,
        "r10_window_25min_means": R10_WINDOW_25MIN_MEANS_SQL,
        "late_uploads_report": LATE_UPLOADS_REPORT_SQL,
        "run_inventory": RUN_INVENTORY_SQL,
        "device_daily_summary": DEVICE_DAILY_SUMMARY_SQL,
        "rows_after_retirement": ROWS_AFTER_RETIREMENT_SQL,
        "clock_reset_files": CLOCK_RESET_FILES_SQL,
        "heater_phase_features": HEATER_PHASE_FEATURES_SQL,
        "duplicate_rows_report": DUPLICATE_ROWS_REPORT_SQL,
        "split_counts": SPLIT_COUNTS_SQL,
        "persistence_metrics": PERSISTENCE_METRICS_SQL,
        "channel_baseline_drift": CHANNEL_BASELINE_DRIFT_SQL,
        "humid_high_co_share": HUMID_HIGH_CO_SHARE_SQL,
        "max_divider_resistance_by_voltage": MAX_DIVIDER_RESISTANCE_BY_VOLTAGE_SQL,
        "quarantine_bad_lines": QUARANTINE_BAD_LINES_SQL,
        "file_ingest_reconciliation": FILE_INGEST_RECONCILIATION_SQL,
        "heater_phase_median": HEATER_PHASE_MEDIAN_SQL,
        "channel_dropout_spans": CHANNEL_DROPOUT_SPANS_SQL,
        "feature_timeline": FEATURE_TIMELINE_SQL,
        "outage_ticks": OUTAGE_TICKS_SQL,
        "heater_phase_stats": HEATER_PHASE_STATS_SQL,
        "regular_grid_timeline": REGULAR_GRID_TIMELINE_SQL,
        "multi_output_targets": MULTI_OUTPUT_TARGETS_SQL,
        "timeline_split": TIMELINE_SPLIT_SQL,
        "supervised_table": SUPERVISED_TABLE_SQL,
        "train_zscore_stats": TRAIN_ZSCORE_STATS_SQL,
        "winsor_bounds": WINSOR_BOUNDS_SQL,
        "winsorize_buckets": WINSORIZE_BUCKETS_SQL,
        "histograms": HISTOGRAMS_SQL,
        "box_stats_by_sensor": BOX_STATS_BY_SENSOR_SQL,
        "resistance_response_to_co": RESISTANCE_RESPONSE_TO_CO_SQL,
        "scale_splits": SCALE_SPLITS_SQL,
        "persistence_channel_metrics": PERSISTENCE_CHANNEL_METRICS_SQL,
        "persistence_baseline_rmse": PERSISTENCE_BASELINE_RMSE_SQL,
        "segment_mean_vs_co_roll": SEGMENT_MEAN_VS_CO_ROLL_SQL,
        "ingest_csv_text_logs": INGEST_CSV_TEXT_LOGS_SQL,
        "stream_parse_text_logs": INGEST_CSV_TEXT_LOGS_SQL,
        "upsert_current_readings": CURRENT_READINGS_SQL,
        "stream_condition_counts": STREAM_CONDITION_COUNTS_SQL,
        "stream_resample_5min": STREAM_RESAMPLE_5MIN_SQL,
        "stream_quality_alerts": STREAM_QUALITY_ALERTS_SQL,
        "interpolate_mean_series": INTERPOLATE_MEAN_SERIES_SQL,
        "write_partitioned_series": WRITE_PARTITIONED_SERIES_SQL,
    }
