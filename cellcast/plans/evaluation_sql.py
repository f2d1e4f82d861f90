"""Reference SQL (DuckDB dialect) stating what each evaluation job returns.

The statements read the input tables as views under their own names (``forecast_files``,
``cell_sites``).  Tests run them next to the Spark jobs and compare the results.
"""

# Forecast rows with keys recovered from the result file name and the 0-based step in the file.
FORECAST_ROWS = r"""
WITH named AS (
  SELECT CASE WHEN file_name LIKE 'result4g/%' THEN '4G'
              WHEN file_name LIKE 'result5g/%' THEN '5G' END AS network,
         split_part(file_name, '/', 2) AS split,
         string_split(regexp_replace(split_part(file_name, '/', 3), '\.csv$', ''), '_') AS parts,
         file_name, ds, actual, predicted
  FROM forecast_files
)
SELECT network, split, parts[1] AS city,
       CASE WHEN network = '4G' THEN parts[2] END AS district,
       CASE WHEN network = '4G' THEN parts[3] ELSE parts[2] END AS scene,
       CASE WHEN network = '4G' THEN parts[4] ELSE parts[3] END AS cell_id,
       ds,
       CAST(row_number() OVER (PARTITION BY file_name ORDER BY ds) - 1 AS INTEGER) AS step,
       actual, predicted
FROM named
"""

_METRICS = """
  count(*) AS days,
  100 * abs(avg(abs(actual)) - avg(abs(predicted)))
      / nullif((avg(abs(actual)) + avg(abs(predicted))) / 2, 0) AS deviation,
  100 * abs((avg(actual) - avg(predicted)) / nullif(avg(predicted), 0)) AS rel_deviation,
  (sum(predicted) - sum(actual)) / nullif(sum(actual), 0) AS growth,
  abs((sum(predicted) - sum(actual)) / nullif(sum(actual), 0)) AS abs_growth,
  avg((actual - predicted) ^ 2) AS mse,
  avg(abs(actual - predicted)) AS mae,
  CASE WHEN min(actual) > -1 AND min(predicted) > -1
       THEN avg((ln(1 + actual) - ln(1 + predicted)) ^ 2) END AS msle,
  sum(actual) AS actual_total,
  sum(predicted) AS predicted_total
"""

# Per-cell metrics over the last 180 test rows with an actual value.
CELL_METRICS = f"""
WITH f AS ({FORECAST_ROWS}),
t AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY network, split, cell_id ORDER BY ds DESC) AS pos
    FROM f WHERE split = 'test'
  ) WHERE pos <= 180 AND actual IS NOT NULL
)
SELECT network, cell_id, min(city) AS city, min(district) AS district, min(scene) AS scene,
{_METRICS}
FROM t GROUP BY network, cell_id
"""

# Per-cell metrics of every split: the last 180 test rows and all train rows.
CELL_SPLIT_METRICS = f"""
WITH f AS ({FORECAST_ROWS}),
t AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY network, split, cell_id ORDER BY ds DESC) AS pos
    FROM f
  ) WHERE (split <> 'test' OR pos <= 180) AND actual IS NOT NULL
)
SELECT network, split, cell_id, min(city) AS city, min(district) AS district, min(scene) AS scene,
{_METRICS}
FROM t GROUP BY network, split, cell_id
"""

CELL_FORECAST_METRICS = f"""
SELECT network, cell_id, city, district, scene, days, deviation, rel_deviation, growth,
       abs_growth, mse, mae, msle
FROM ({CELL_METRICS})
"""

ACCURACY_BY_SCENE = f"""
SELECT network, scene, count(*) AS cell_count, median(deviation) AS median,
       avg(deviation) AS mean, avg(mse) AS mse, avg(mae) AS mae,
       round_even(100.0 * count(*) FILTER (WHERE deviation <= 10) / count(*), 0) AS le_10,
       round_even(100.0 * count(*) FILTER (WHERE deviation <= 20) / count(*), 0) AS le_20,
       round_even(100.0 * count(*) FILTER (WHERE deviation <= 30) / count(*), 0) AS le_30,
       round_even(100.0 * count(*) FILTER (WHERE deviation <= 40) / count(*), 0) AS le_40,
       round_even(100.0 * count(*) FILTER (WHERE deviation > 40 OR deviation IS NULL) / count(*), 0)
         AS gt_40
FROM ({CELL_METRICS})
GROUP BY network, scene
ORDER BY network, median NULLS LAST, scene
"""

ACCURACY_BY_DISTRICT = f"""
SELECT network, district, count(*) AS cells, median(rel_deviation) AS median,
       avg(rel_deviation) AS mean
FROM ({CELL_METRICS})
GROUP BY network, district
ORDER BY network, median NULLS LAST, district
"""

HORIZON_GROWTH = f"""
SELECT network, cell_id, scene, actual_total, predicted_total, growth FROM ({CELL_METRICS})
"""

OVERALL_ACCURACY = f"""
SELECT network, count(*) AS cells,
       round_even(100.0 * count(*) FILTER (WHERE deviation <= 10) / count(*), 0) AS le_10,
       round_even(100.0 * count(*) FILTER (WHERE deviation <= 20) / count(*), 0) AS le_20,
       round_even(100.0 * count(*) FILTER (WHERE deviation <= 30) / count(*), 0) AS le_30,
       round_even(100.0 * count(*) FILTER (WHERE deviation <= 40) / count(*), 0) AS le_40,
       round_even(100.0 * count(*) FILTER (WHERE deviation > 40 OR deviation IS NULL) / count(*), 0)
         AS gt_40
FROM ({CELL_METRICS})
WHERE scene IS NULL OR scene NOT IN ('集贸市场', '会展中心', '城中村', '别墅群', '高铁', '高速公路',
                                     '风景区', '地铁', '其他', '高校')
GROUP BY network
"""

HIT_RATE = f"""
SELECT network, split, count(*) AS cells,
       100.0 * count(*) FILTER (WHERE deviation < 20) / count(*) AS hit_rate
FROM ({CELL_SPLIT_METRICS})
GROUP BY network, split
"""

FIT_QUALITY = f"""
SELECT network, split, count(*) AS rows,
       sqrt(avg((actual - predicted) ^ 2)) AS rmse,
       avg(abs(actual - predicted)) AS mae,
       CASE WHEN var_pop(actual) <> 0 THEN 1 - avg((actual - predicted) ^ 2) / var_pop(actual) END AS r2
FROM ({FORECAST_ROWS})
WHERE actual IS NOT NULL
GROUP BY network, split
"""

ERROR_BY_ATTRIBUTE = f"""
WITH m AS ({CELL_METRICS}),
j AS (
  SELECT m.network, m.cell_id, m.deviation, s.vendor, s.district AS s_district, trim(s.scene) AS s_scene
  FROM m JOIN cell_sites s ON m.cell_id = trim(s.cgi)
),
stacked AS (
  SELECT network, deviation, 'vendor' AS attribute, vendor AS value FROM j
  UNION ALL SELECT network, deviation, 'district', s_district FROM j
  UNION ALL SELECT network, deviation, 'scene', s_scene FROM j
),
g AS (
  SELECT network, attribute, value, count(*) AS cells, median(deviation) AS median,
         avg(deviation) AS mean
  FROM stacked GROUP BY network, attribute, value
)
SELECT *, CAST(row_number() OVER (PARTITION BY network, attribute
                                   ORDER BY median NULLS LAST, value NULLS LAST) AS INTEGER) AS rank
FROM g
"""

ERROR_DISTRIBUTION = f"""
SELECT network, scene, count(*) AS cells,
       quantile_cont(deviation, 0.0) AS q0, quantile_cont(deviation, 0.25) AS q25,
       quantile_cont(deviation, 0.5) AS q50, quantile_cont(deviation, 0.75) AS q75,
       quantile_cont(deviation, 1.0) AS q100,
       [count(*) FILTER (WHERE deviation >= 0 AND deviation < 10),
        count(*) FILTER (WHERE deviation >= 10 AND deviation < 20),
        count(*) FILTER (WHERE deviation >= 20 AND deviation < 30),
        count(*) FILTER (WHERE deviation >= 30 AND deviation < 40),
        count(*) FILTER (WHERE deviation >= 40 AND deviation < 50),
        count(*) FILTER (WHERE deviation >= 50 AND deviation < 60),
        count(*) FILTER (WHERE deviation >= 60 AND deviation < 70),
        count(*) FILTER (WHERE deviation >= 70 AND deviation < 80),
        count(*) FILTER (WHERE deviation >= 80 AND deviation < 90),
        count(*) FILTER (WHERE deviation >= 90 AND deviation < 100),
        count(*) FILTER (WHERE deviation >= 100)] AS buckets
FROM ({CELL_METRICS})
WHERE deviation IS NOT NULL
GROUP BY network, scene
"""

GROUP_SPLIT_REPORT = f"""
WITH m AS ({CELL_SPLIT_METRICS})
SELECT network,
       CASE WHEN network = '4G' THEN city || '_' || district || '_' || scene
            ELSE city || '_' || scene END AS group_key,
       split, count(*) AS cells, avg(mse) AS loss, median(deviation) AS median_deviation,
       100.0 * count(*) FILTER (WHERE deviation < 20) / count(*) AS hit_rate
FROM m
GROUP BY ALL
"""

ERROR_CURVE = f"""
WITH m AS (SELECT * FROM ({CELL_METRICS}) WHERE deviation IS NOT NULL)
SELECT network, scene, cell_id, deviation,
       CAST(row_number() OVER (PARTITION BY network, scene ORDER BY deviation, cell_id) AS INTEGER) AS rank,
       100.0 * row_number() OVER (PARTITION BY network, scene ORDER BY deviation, cell_id)
             / count(*) OVER (PARTITION BY network, scene) AS cum_share
FROM m
"""
