"""Reference SQL (DuckDB dialect) stating what the panel jobs return.

Statements read the input tables as views under their own names.  Tests run them beside the
Spark jobs and compare results.
"""

# Raw export rows with network, cleaned cell id, parsed day, row traffic and validity.
CLASSIFIED_READINGS = r"""
SELECT *,
       CASE WHEN file_name LIKE 'exports4g/%' THEN '4G'
            WHEN file_name LIKE 'exports5g/%' THEN '5G' END AS network,
       nullif(trim(cgi), '') AS cell_id,
       CAST(try_strptime(nullif(regexp_extract(regexp_replace(trim(time_text), '\s+', ' ', 'g'),
                                               '^([A-Za-z]{3} \d{1,2} \d{4})', 1), ''),
                         '%b %d %Y') AS DATE) AS ds,
       coalesce(downlink, 0) + coalesce(uplink, 0) AS traffic,
       coalesce(downlink >= 1e-5, false) AS valid
FROM cell_readings
"""

# The daily traffic table: maximum row traffic per tracked cell and day.
DAILY_TRAFFIC = f"""
WITH c AS ({CLASSIFIED_READINGS}),
a AS (SELECT * FROM c WHERE network IS NOT NULL AND time_text IS NOT NULL AND spare IS NULL
                        AND cell_id IS NOT NULL AND ds IS NOT NULL),
d AS (SELECT network, cell_id, ds, max(traffic) AS traffic, max(CAST(valid AS INTEGER)) AS has_valid
      FROM a GROUP BY ALL),
nd AS (SELECT network, count(DISTINCT ds) AS n FROM d GROUP BY network),
tr AS (SELECT d.network, d.cell_id FROM d JOIN nd USING (network)
       GROUP BY d.network, d.cell_id, nd.n HAVING sum(has_valid) = nd.n)
SELECT network, cell_id, ds, traffic FROM d SEMI JOIN tr USING (network, cell_id)
"""

REJECTED_ROWS = f"""
SELECT file_name, cgi, time_text, downlink, reason FROM (
  SELECT *, CASE WHEN time_text IS NULL THEN 'short_row'
                 WHEN spare IS NOT NULL THEN 'long_row'
                 WHEN cell_id IS NULL THEN 'no_cell'
                 WHEN ds IS NULL THEN 'bad_time'
                 WHEN NOT valid THEN 'low_downlink' END AS reason
  FROM ({CLASSIFIED_READINGS})
) WHERE reason IS NOT NULL
"""

_FILE_DATE = r"""CAST(try_strptime(replace(regexp_extract(split_part(file_name, '/', 3),
                                      '^(\d{4}-\d{2}-?\d{2})', 1), '-', ''), '%Y%m%d') AS DATE)"""

COMPLETE_CELLS = f"""
WITH r AS (
  SELECT CASE WHEN file_name LIKE 'exports4g/%' THEN '4G'
              WHEN file_name LIKE 'exports5g/%' THEN '5G' END AS network,
         {_FILE_DATE} AS export_date,
         nullif(trim(cgi), '') AS cell_id,
         coalesce(downlink >= 1e-5, false) AS valid
  FROM cell_readings
),
nd AS (SELECT network, count(DISTINCT export_date) AS n FROM r WHERE network IS NOT NULL GROUP BY 1),
cd AS (SELECT network, cell_id, count(DISTINCT export_date) AS n FROM r
       WHERE network IS NOT NULL AND valid AND cell_id IS NOT NULL AND export_date IS NOT NULL
       GROUP BY 1, 2)
SELECT cd.network, cd.cell_id FROM cd JOIN nd ON cd.network = nd.network AND cd.n = nd.n
"""

EXPORT_FILES = f"""
SELECT file_name,
       CASE WHEN file_name LIKE 'exports4g/%' THEN '4G'
            WHEN file_name LIKE 'exports5g/%' THEN '5G' END AS network,
       {_FILE_DATE} AS export_date,
       min(loaded_at) AS arrived, count(*) AS rows
FROM cell_readings GROUP BY file_name
"""

SKIPPED_LATE_FILES = f"""
SELECT file_name, network, export_date, arrived, first_arrival, rows FROM (
  SELECT *, min(arrived) OVER (PARTITION BY network, export_date) AS first_arrival
  FROM ({EXPORT_FILES})
) WHERE arrived > first_arrival
"""

NEW_EXPORT_DATES = f"""
WITH f AS ({EXPORT_FILES}),
loaded AS (SELECT network, export_date FROM f WHERE arrived < TIMESTAMPTZ '2022-01-01 00:00:00+00')
SELECT network, export_date, count(*) AS files
FROM f ANTI JOIN loaded USING (network, export_date)
WHERE arrived >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
GROUP BY network, export_date
"""

# One row per listed cell: city, district and its smallest trimmed scene.
CELL_LOCATIONS = """
SELECT nullif(trim(cgi), '') AS cell_id, min(city) AS city, min(district) AS district,
       min(nullif(trim(scene), '')) AS scene
FROM cell_sites WHERE nullif(trim(cgi), '') IS NOT NULL GROUP BY 1
"""

_GROUP_KEY = """CASE WHEN t.network = '4G' THEN l.city || '_' || l.district || '_' || l.scene
            WHEN t.network = '5G' THEN l.city || '_' || l.scene END"""

KEYED_TRAFFIC = f"""
SELECT t.*, {_GROUP_KEY} AS group_key
FROM ({DAILY_TRAFFIC}) t LEFT JOIN ({CELL_LOCATIONS}) l ON t.cell_id = l.cell_id
"""

PANEL_DOMAINS = f"""
SELECT network, group_key, count(DISTINCT cell_id) AS cells, count(DISTINCT ds) AS days,
       min(ds) AS first_ds, max(ds) AS last_ds, count(*) AS rows
FROM ({KEYED_TRAFFIC}) GROUP BY network, group_key
"""

CITY_DAILY_TOTAL = f"""
SELECT t.network, l.city, t.ds, sum(t.traffic) AS total_traffic
FROM ({DAILY_TRAFFIC}) t JOIN ({CELL_LOCATIONS}) l ON t.cell_id = l.cell_id
GROUP BY ALL
"""

CITY_TRAFFIC = f"""
SELECT network, cell_id, ds, traffic FROM ({DAILY_TRAFFIC})
WHERE cell_id IN (SELECT trim(cgi) FROM cell_sites WHERE city = 'Velmora')
"""

PAIRED_CELL_TRAFFIC = f"""
WITH p AS (SELECT DISTINCT cgi, paired_cgi FROM cell_pairs),
t AS (SELECT * FROM ({DAILY_TRAFFIC}) WHERE network = '4G')
SELECT p.cgi AS cell_id, t.ds, avg(t.traffic) AS paired_mean, count(*) AS paired_cells
FROM p JOIN t ON t.cell_id = p.paired_cgi GROUP BY p.cgi, t.ds
"""

SMOOTH_TRAFFIC = f"""
SELECT network, cell_id, ds, smoothed FROM (
  SELECT network, cell_id, ds,
         avg(traffic) OVER (PARTITION BY network, cell_id ORDER BY ds
                            ROWS BETWEEN 3 PRECEDING AND 2 FOLLOWING) AS smoothed,
         row_number() OVER (PARTITION BY network, cell_id ORDER BY ds) AS i,
         count(*) OVER (PARTITION BY network, cell_id) AS t
  FROM ({DAILY_TRAFFIC})
) WHERE i > 3 AND i <= t - 3
"""

TRACKED_CELL_SITES = f"""
WITH cells AS (SELECT DISTINCT network, cell_id FROM ({DAILY_TRAFFIC})),
s AS (SELECT nullif(trim(cgi), '') AS cell_id, network, city, district,
             nullif(trim(scene), '') AS scene, vendor, band, cover_type, site_id, azimuth,
             antenna_height FROM cell_sites)
SELECT s.*, CASE WHEN s.network = '4G' THEN s.city || '_' || s.district || '_' || s.scene
                 WHEN s.network = '5G' THEN s.city || '_' || s.scene END AS group_key
FROM s SEMI JOIN cells USING (network, cell_id)
"""

CELL_BATCHES = f"""
WITH c AS (SELECT DISTINCT network, group_key, cell_id FROM ({KEYED_TRAFFIC}) WHERE group_key IS NOT NULL)
SELECT network, group_key, cell_id,
       CAST(floor((row_number() OVER (PARTITION BY network, group_key ORDER BY cell_id) - 1) / 100)
            AS INTEGER) AS batch
FROM c
"""

PENDING_CELLS = f"""
WITH done AS (
  SELECT DISTINCT CASE WHEN file_name LIKE 'result4g/test/%' THEN '4G'
                       WHEN file_name LIKE 'result5g/test/%' THEN '5G' END AS network,
         regexp_extract(file_name, '_([^_/]*)\\.csv$', 1) AS cell_id
  FROM forecast_files
  WHERE file_name LIKE 'result4g/test/%' OR file_name LIKE 'result5g/test/%'
),
c AS (SELECT DISTINCT network, group_key, cell_id FROM ({KEYED_TRAFFIC}) WHERE group_key IS NOT NULL)
SELECT network, group_key, cell_id FROM c ANTI JOIN done USING (network, cell_id)
"""

PERIODIC_FEATURES = f"""
SELECT network, cell_id, ds, 1.0 * traffic + 0.0 AS linear,
       [sin(0.5 * traffic + 0.0), sin(2.0 * traffic + 1.0)] AS periodic
FROM ({DAILY_TRAFFIC})
"""

POSITIONAL_ENCODING = f"""
WITH p AS (
  SELECT network, cell_id, ds,
         CAST(row_number() OVER (PARTITION BY network, cell_id ORDER BY ds) - 1 AS INTEGER) AS position
  FROM ({DAILY_TRAFFIC})
)
SELECT network, cell_id, ds, position,
       list_transform(range(16), lambda i: CASE WHEN i % 2 = 0
           THEN sin(position / pow(10000, 2 * (i // 2) / 16))
           ELSE cos(position / pow(10000, 2 * (i // 2) / 16)) END) AS encoding
FROM p
"""

CALENDAR = """
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2022-12-31', INTERVAL 1 DAY)) AS DATE) AS ds)
SELECT d.ds, CAST(year(d.ds) AS INTEGER) AS year, CAST(month(d.ds) AS INTEGER) AS month,
       CAST(day(d.ds) AS INTEGER) AS day, CAST(isodow(d.ds) AS INTEGER) AS dayofweek,
       CAST(dayofyear(d.ds) AS INTEGER) AS dayofyear,
       CAST(coalesce(h.is_workday, CASE WHEN isodow(d.ds) <= 5 THEN 1 ELSE 0 END) AS INTEGER) AS is_workday,
       CAST(coalesce(h.is_holiday, CASE WHEN isodow(d.ds) <= 5 THEN 0 ELSE 1 END) AS INTEGER) AS is_holiday
FROM d LEFT JOIN holiday_days h ON h.ds = d.ds
"""

CLASSIFY_WEATHER_TEXT = """
SELECT weather,
       CASE WHEN weather LIKE '%雨%' THEN 'rain' WHEN weather LIKE '%雪%' THEN 'snow'
            WHEN weather LIKE '%晴%' THEN 'sunny' ELSE 'cloudy' END AS history_class,
       CASE WHEN weather LIKE '%雨%' THEN 'rain' WHEN weather LIKE '%雪%' THEN 'snow'
            WHEN weather LIKE '%云%' THEN 'cloudy' ELSE 'sunny' END AS forecast_class
FROM (SELECT DISTINCT weather FROM weather_daily WHERE weather IS NOT NULL)
"""

# Weather per city on every day, back-filled by the next later non-null value.
FILLED_WEATHER = """
WITH w AS (SELECT city, ds, max(weather) AS weather, max(temp_max) AS temp_max, max(temp_min) AS temp_min
           FROM weather_daily GROUP BY city, ds),
g AS (SELECT city, CAST(unnest(generate_series(DATE '2020-01-01', greatest(max(ds), DATE '2022-06-30'),
                                               INTERVAL 1 DAY)) AS DATE) AS ds
      FROM w GROUP BY city),
j AS (SELECT g.city, g.ds, w.weather, w.temp_max, w.temp_min FROM g LEFT JOIN w USING (city, ds))
SELECT city, ds,
       last_value(temp_max IGNORE NULLS) OVER (PARTITION BY city ORDER BY ds DESC
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temp_max,
       last_value(temp_min IGNORE NULLS) OVER (PARTITION BY city ORDER BY ds DESC
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temp_min,
       last_value(weather IGNORE NULLS) OVER (PARTITION BY city ORDER BY ds DESC
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS weather_filled,
       weather
FROM j
"""

FILLED_CASES = """
WITH c AS (SELECT ds, max(active_cases) AS active_cases FROM case_daily
           WHERE province = 'North Vael' GROUP BY ds),
g AS (SELECT CAST(unnest(generate_series(DATE '2020-01-01', greatest(max(ds), DATE '2022-06-30'),
                                         INTERVAL 1 DAY)) AS DATE) AS ds FROM c)
SELECT g.ds, last_value(c.active_cases IGNORE NULLS) OVER (ORDER BY g.ds DESC
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS active_cases
FROM g LEFT JOIN c USING (ds)
"""

DAILY_COVARIATES = f"""
SELECT w.city, w.ds, w.temp_max, w.temp_min, w.weather_filled AS weather, c.active_cases
FROM ({FILLED_WEATHER}) w LEFT JOIN ({FILLED_CASES}) c USING (ds)
WHERE w.ds <= DATE '2022-06-30'
"""

FEATURE_TABLE_4G = f"""
WITH t AS (SELECT * FROM ({KEYED_TRAFFIC}) WHERE network = '4G'
           AND cell_id IN (SELECT nullif(trim(cgi), '') FROM cell_sites)),
loc AS ({CELL_LOCATIONS}),
other AS ({CITY_DAILY_TOTAL}),
w AS ({FILLED_WEATHER}),
c AS ({FILLED_CASES}),
cal AS ({CALENDAR})
SELECT t.cell_id, t.group_key, t.ds,
       coalesce(o.total_traffic, 0.0) AS other_traffic,
       CAST(c.active_cases AS BIGINT) AS active_cases,
       CAST(w.temp_max AS INTEGER) AS temp_max, CAST(w.temp_min AS INTEGER) AS temp_min,
       CAST(w.weather IS NOT NULL AND w.weather NOT LIKE '%雨%' AND w.weather NOT LIKE '%雪%'
            AND w.weather NOT LIKE '%晴%' AS INTEGER) AS is_cloudy,
       CAST(w.weather IS NOT NULL AND w.weather NOT LIKE '%雨%' AND w.weather NOT LIKE '%雪%'
            AND w.weather LIKE '%晴%' AS INTEGER) AS is_sunny,
       CAST(coalesce(w.weather LIKE '%雨%', false) AS INTEGER) AS is_rain,
       CAST(coalesce(w.weather NOT LIKE '%雨%' AND w.weather LIKE '%雪%', false) AS INTEGER) AS is_snow,
       cal.year, cal.month, cal.day, cal.dayofweek, cal.dayofyear, cal.is_workday, cal.is_holiday,
       t.traffic
FROM t
LEFT JOIN loc ON loc.cell_id = t.cell_id
LEFT JOIN other o ON o.network = '5G' AND o.city = loc.city AND o.ds = t.ds
LEFT JOIN w ON w.city = loc.city AND w.ds = t.ds
LEFT JOIN c ON c.ds = t.ds
JOIN cal ON cal.ds = t.ds
"""

FEATURE_TABLE_5G = f"""
WITH t AS (SELECT * FROM ({KEYED_TRAFFIC}) WHERE network = '5G'
           AND cell_id IN (SELECT nullif(trim(cgi), '') FROM cell_sites)),
dates AS (SELECT ds, row_number() OVER (ORDER BY ds DESC) AS k FROM (SELECT DISTINCT ds FROM t)),
cal AS ({CALENDAR})
SELECT t.cell_id, t.group_key, t.ds, cal.year, cal.month, cal.day, cal.dayofweek, cal.dayofyear,
       cal.is_workday, cal.is_holiday, t.traffic
FROM t JOIN cal ON cal.ds = t.ds
WHERE t.ds IN (SELECT ds FROM dates WHERE k < 200)
"""

FEATURE_TABLE_5G_ALL = FEATURE_TABLE_5G.replace("k < 200", "k < 1000")

MINMAX_SCALER = f"""
WITH f AS (SELECT *, row_number() OVER (PARTITION BY cell_id ORDER BY ds DESC) AS rd
           FROM ({FEATURE_TABLE_4G})),
fit AS (SELECT * FROM f WHERE rd > 240),
u AS (
  SELECT group_key, 'other_traffic' AS feature, min(other_traffic) AS lo, max(other_traffic) AS hi
  FROM fit GROUP BY 1
  UNION ALL SELECT group_key, 'active_cases', min(active_cases), max(active_cases) FROM fit GROUP BY 1
  UNION ALL SELECT group_key, 'temp_max', min(temp_max), max(temp_max) FROM fit GROUP BY 1
  UNION ALL SELECT group_key, 'temp_min', min(temp_min), max(temp_min) FROM fit GROUP BY 1
)
SELECT group_key, feature, CAST(lo AS DOUBLE) AS lo, CAST(hi AS DOUBLE) AS hi FROM u WHERE lo IS NOT NULL
"""

CALENDAR_PROFILE = f"""
SELECT group_key, month, day, dayofweek, sum(traffic) AS total
FROM ({FEATURE_TABLE_5G}) GROUP BY ALL
"""

HOLDOUT_SPLIT = f"""
WITH r AS (
  SELECT cell_id, ds, row_number() OVER (PARTITION BY cell_id ORDER BY ds) - 1 AS r,
         count(*) OVER (PARTITION BY cell_id) AS t,
         lead(ds) OVER (PARTITION BY cell_id ORDER BY ds) AS target_start
  FROM ({FEATURE_TABLE_5G_ALL})
)
SELECT cell_id, CAST(r - 59 AS INTEGER) AS window_index, ds AS origin, target_start,
       (r - 59) < t - 60 - 360 + 1 AS is_train,
       (t - 60 - 360 + 1 >= 1 AND (r - 59) = floor(0.8 * (t - 60 - 360 + 1))) AS is_val,
       (r - 59) = t - 240 AS is_test
FROM r WHERE r - 59 >= 0 AND r + 180 <= t - 1
"""

VALIDATION_SPLIT = f"""
WITH r AS (
  SELECT cell_id, ds, row_number() OVER (PARTITION BY cell_id ORDER BY ds) - 1 AS r,
         count(*) OVER (PARTITION BY cell_id) AS t
  FROM ({FEATURE_TABLE_5G_ALL})
)
SELECT cell_id, CAST(r - 59 AS INTEGER) AS window_index, ds AS origin,
       (r - 59) < floor(0.8 * (t - 240 + 1)) AS is_train,
       (r - 59) >= floor(0.8 * (t - 240 + 1)) AS is_val,
       (r - 59) = t - 240 AS is_test
FROM r WHERE r - 59 >= 0 AND r + 180 <= t - 1
"""

OVERLAP_WINDOWS = f"""
WITH r AS (
  SELECT cell_id, ds, row_number() OVER (PARTITION BY cell_id ORDER BY ds) - 1 AS r,
         count(*) OVER (PARTITION BY cell_id) AS t,
         list(traffic) OVER (PARTITION BY cell_id ORDER BY ds ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS past,
         list(traffic) OVER (PARTITION BY cell_id ORDER BY ds ROWS BETWEEN 1 FOLLOWING AND 180 FOLLOWING) AS target
  FROM ({FEATURE_TABLE_5G_ALL})
)
SELECT cell_id, CAST(r - 59 AS INTEGER) AS window_index, ds AS origin, past, target
FROM r WHERE r - 59 >= 0 AND r + 180 <= t - 1
"""

NAIVE_FORECAST_BASELINE = f"""
WITH r AS (
  SELECT group_key, cell_id, ds, traffic,
         row_number() OVER (PARTITION BY cell_id ORDER BY ds) - 1 AS r,
         count(*) OVER (PARTITION BY cell_id) AS t
  FROM ({FEATURE_TABLE_4G})
),
p AS (SELECT cell_id, avg(traffic) AS predicted FROM r
      WHERE t >= 240 AND r >= t - 240 AND r < t - 180 GROUP BY cell_id)
SELECT r.group_key, r.cell_id, CAST(r.r - (r.t - 180) AS INTEGER) AS step, r.ds,
       r.traffic AS actual, p.predicted
FROM r JOIN p USING (cell_id)
WHERE r.t >= 240 AND r.r >= r.t - 180
"""

TRAINING_WINDOWS = f"""
WITH f AS ({FEATURE_TABLE_4G}),
s AS ({MINMAX_SCALER}),
g AS (
  SELECT group_key,
         max(CASE WHEN feature = 'other_traffic' THEN lo END) AS lo_ot, max(CASE WHEN feature = 'other_traffic' THEN hi END) AS hi_ot,
         max(CASE WHEN feature = 'active_cases' THEN lo END) AS lo_ac, max(CASE WHEN feature = 'active_cases' THEN hi END) AS hi_ac,
         max(CASE WHEN feature = 'temp_max' THEN lo END) AS lo_tx, max(CASE WHEN feature = 'temp_max' THEN hi END) AS hi_tx,
         max(CASE WHEN feature = 'temp_min' THEN lo END) AS lo_tn, max(CASE WHEN feature = 'temp_min' THEN hi END) AS hi_tn
  FROM s GROUP BY 1
),
x AS (
  SELECT f.*,
    CASE WHEN hi_ot = lo_ot THEN other_traffic - lo_ot ELSE (other_traffic - lo_ot) / (hi_ot - lo_ot) END AS s_ot,
    CASE WHEN hi_ac = lo_ac THEN active_cases - lo_ac ELSE (active_cases - lo_ac) / (hi_ac - lo_ac) END AS s_ac,
    CASE WHEN hi_tx = lo_tx THEN temp_max - lo_tx ELSE (temp_max - lo_tx) / (hi_tx - lo_tx) END AS s_tx,
    CASE WHEN hi_tn = lo_tn THEN temp_min - lo_tn ELSE (temp_min - lo_tn) / (hi_tn - lo_tn) END AS s_tn
  FROM f LEFT JOIN g USING (group_key)
),
r AS (
  SELECT cell_id, group_key, ds,
         row_number() OVER w - 1 AS r,
         count(*) OVER (PARTITION BY cell_id) AS t,
         flatten(list([CAST(s_ot AS DOUBLE), s_ac, s_tx, s_tn, is_cloudy, is_sunny, is_rain, is_snow,
                       year, month, day, dayofweek, dayofyear, is_workday, is_holiday, traffic])
                 OVER (w ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)) AS past,
         list(traffic) OVER (w ROWS BETWEEN 1 FOLLOWING AND 180 FOLLOWING) AS target,
         flatten(list([year, month, day, dayofweek, dayofyear, is_workday, is_holiday])
                 OVER (w ROWS BETWEEN 1 FOLLOWING AND 180 FOLLOWING)) AS future
  FROM x
  WINDOW w AS (PARTITION BY cell_id ORDER BY ds)
)
SELECT cell_id, group_key, CAST(r - 59 AS INTEGER) AS window_index, ds AS origin, past, target, future,
       (r - 59) < t - 60 - 360 + 1 AS is_train,
       (t - 60 - 360 + 1 >= 1 AND (r - 59) = floor(0.8 * (t - 60 - 360 + 1))) AS is_val,
       (r - 59) = t - 240 AS is_test,
       (r - 59) = 0 AS is_first
FROM r WHERE r - 59 >= 0 AND r + 180 <= t - 1
"""

_MODEL_NUMBERS = (
    "other_traffic", "active_cases", "temp_max", "temp_min", "azimuth", "antenna_height",
    "year", "month", "day", "dayofweek", "dayofyear",
)


def _scaled(name: str) -> str:
    return f"(f.{name} - lo_{name}) / CASE WHEN hi_{name} = lo_{name} THEN 1 ELSE (hi_{name} - lo_{name})::DOUBLE END AS {name}"


MODEL_INPUT_4G = f"""
WITH features AS ({FEATURE_TABLE_4G}),
listed AS (SELECT trim(cgi) AS cell_id, * EXCLUDE (cgi) FROM cell_sites),
placed AS (SELECT cell_id, max(azimuth) AS azimuth, max(antenna_height) AS antenna_height FROM listed GROUP BY cell_id),
said AS (UNPIVOT (SELECT DISTINCT cell_id, network, vendor, band, cover_type FROM listed) ON network, vendor, band, cover_type INTO NAME attribute VALUE level),
levels AS (SELECT DISTINCT attribute, level FROM said QUALIFY dense_rank() OVER (PARTITION BY attribute ORDER BY level) > 1),
encoded AS (
  SELECT p.cell_id, list((EXISTS (FROM said s WHERE s.cell_id = p.cell_id AND s.attribute = l.attribute AND s.level = l.level))::INT ORDER BY l.attribute, l.level) AS indicators
  FROM placed p CROSS JOIN levels l GROUP BY p.cell_id
),
f AS (
  SELECT *, row_number() OVER (PARTITION BY cell_id ORDER BY ds DESC) > 240 AS is_fit
  FROM features JOIN placed USING (cell_id) JOIN encoded USING (cell_id) WHERE group_key IS NOT NULL
),
ranges AS (SELECT group_key, {", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in _MODEL_NUMBERS)} FROM f WHERE is_fit GROUP BY group_key)
SELECT cell_id, group_key, ds, {", ".join(map(_scaled, _MODEL_NUMBERS[:6]))}, indicators, is_cloudy, is_sunny, is_rain, is_snow,
  {", ".join(map(_scaled, _MODEL_NUMBERS[6:]))}, is_workday, is_holiday, traffic
FROM f LEFT JOIN ranges USING (group_key)
"""
