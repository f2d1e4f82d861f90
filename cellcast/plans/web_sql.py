"""Reference SQL (DuckDB dialect) stating what the web page jobs return."""

WEATHER_HISTORY = r"""
WITH p AS (
  SELECT string_split(regexp_replace(url, '[?#].*$', ''), '/') AS seg, body FROM web_pages
  WHERE url LIKE '%/history/%'
),
t AS (
  SELECT seg[-2] AS city,
         CAST(try_strptime(nullif(regexp_extract(seg[-1], '^(\d{8})', 1), ''), '%Y%m%d') AS DATE) AS ds,
         regexp_extract_all(regexp_extract(body, '(?s)<table[^>]*>(.*?)</table>', 1),
                            '(?s)<tr[^>]*>(.*?)</tr>', 1) AS rows
  FROM p
),
c AS (
  SELECT city, ds,
         regexp_extract_all(rows[1], '<t[hd][^>]*>(.*?)</t[hd]>', 1) AS head,
         regexp_extract_all(rows[2], '<t[hd][^>]*>(.*?)</t[hd]>', 1) AS cond,
         regexp_extract_all(rows[3], '<t[hd][^>]*>(.*?)</t[hd]>', 1) AS temp
  FROM t
),
v AS (
  SELECT city, ds,
         nullif(trim(regexp_replace(cond[list_position(head, '白天')], '<[^>]*>', '', 'g')), '') AS day_weather,
         nullif(trim(regexp_replace(cond[list_position(head, '夜晚')], '<[^>]*>', '', 'g')), '') AS night_weather,
         TRY_CAST(nullif(regexp_extract(temp[list_position(head, '白天')], '(-?\d+)\s*℃', 1), '') AS INTEGER) AS temp_day,
         TRY_CAST(nullif(regexp_extract(temp[list_position(head, '夜晚')], '(-?\d+)\s*℃', 1), '') AS INTEGER) AS temp_night
  FROM c
)
SELECT city, ds, day_weather, night_weather, temp_day, temp_night,
       CASE WHEN day_weather IS NULL AND night_weather IS NULL THEN NULL
            WHEN concat_ws('/', day_weather, night_weather) LIKE '%雨%' THEN 'rain'
            WHEN concat_ws('/', day_weather, night_weather) LIKE '%雪%' THEN 'snow'
            WHEN concat_ws('/', day_weather, night_weather) LIKE '%晴%' THEN 'sunny'
            ELSE 'cloudy' END AS weather_class
FROM v
"""

WEATHER_FORECAST = r"""
WITH p AS (
  SELECT url, string_split(regexp_replace(url, '[?#].*$', ''), '/') AS seg,
         regexp_extract_all(regexp_extract(body, '(?s)<ul class="t clearfix">(.*?)</ul>', 1),
                            '(?s)<li[^>]*>(.*?)</li>', 1) AS days
  FROM web_pages WHERE url LIKE '%/forecast/%'
),
d AS (
  SELECT url, seg[-2] AS city,
         CAST(try_strptime(nullif(regexp_extract(seg[-1], '^(\d{8})', 1), ''), '%Y%m%d') AS DATE) AS issued,
         CAST(generate_subscripts(days, 1) - 1 AS INTEGER) AS position, unnest(days) AS li
  FROM p
),
v AS (
  SELECT url, city, issued, position,
         nullif(trim(regexp_extract(li, '(?s)<p class="wea">(.*?)</p>', 1)), '') AS weather,
         TRY_CAST(nullif(regexp_extract(regexp_extract(li, '(?s)<span[^>]*>(.*?)</span>', 1), '(-?\d+)', 1), '') AS INTEGER) AS high,
         TRY_CAST(nullif(regexp_extract(regexp_extract(li, '(?s)<i[^>]*>(.*?)</i>', 1), '(-?\d+)', 1), '') AS INTEGER) AS low
  FROM d
)
SELECT city, issued, position, CAST(issued + position AS DATE) AS ds, weather,
       coalesce(high, lead(high) OVER (PARTITION BY url ORDER BY position)) AS high, low,
       CASE WHEN weather IS NULL THEN NULL WHEN weather LIKE '%雨%' THEN 'rain'
            WHEN weather LIKE '%雪%' THEN 'snow' WHEN weather LIKE '%云%' THEN 'cloudy'
            ELSE 'sunny' END AS weather_class
FROM v
"""

AREA_STATS = r"""
WITH p AS (
  SELECT CAST(try_strptime(regexp_extract(url, '/(\d{8})[^/]*$', 1), '%Y%m%d') AS DATE) AS page_date,
         regexp_extract(regexp_extract(body, '(?s)<script id="getAreaStat">(.*?)</script>', 1),
                        '(?s)(\[.*\])', 1) AS js
  FROM web_pages WHERE url LIKE '%/area/%'
),
prov AS (SELECT page_date, unnest(from_json(js, '[{"provinceShortName":"VARCHAR","currentConfirmedCount":"BIGINT","confirmedCount":"BIGINT","suspectedCount":"BIGINT","curedCount":"BIGINT","deadCount":"BIGINT","locationId":"BIGINT","statisticsData":"VARCHAR","cities":[{"cityName":"VARCHAR","currentConfirmedCount":"BIGINT","confirmedCount":"BIGINT","suspectedCount":"BIGINT","curedCount":"BIGINT","deadCount":"BIGINT","locationId":"BIGINT"}]}]')) AS p FROM p),
cities AS (SELECT page_date, p.provinceShortName AS province, p.statisticsData AS statistics_url, unnest(p.cities) AS c FROM prov)
SELECT page_date, 'province' AS level, p.provinceShortName AS province, CAST(NULL AS VARCHAR) AS city,
       p.locationId AS location_id, p.currentConfirmedCount AS current_confirmed, p.confirmedCount AS confirmed,
       p.suspectedCount AS suspected, p.curedCount AS cured, p.deadCount AS dead, p.statisticsData AS statistics_url
FROM prov
UNION ALL
SELECT page_date, 'city', province, c.cityName, c.locationId, c.currentConfirmedCount, c.confirmedCount,
       c.suspectedCount, c.curedCount, c.deadCount, statistics_url
FROM cities
"""

CASE_SERIES = f"""
WITH a AS ({AREA_STATS}),
link AS (SELECT province, arg_max(statistics_url, page_date) AS url FROM a
         WHERE level = 'province' AND province = 'North Vael' GROUP BY province),
s AS (SELECT link.province, from_json(w.body, '{{"data":[{{"dateId":"BIGINT","currentConfirmedCount":"BIGINT"}}]}}').data AS data
      FROM link JOIN web_pages w ON w.url = link.url),
e AS (SELECT province, generate_subscripts(data, 1) AS pos, unnest(data) AS e FROM s),
d AS (SELECT province, pos, CAST(try_strptime(CAST(e.dateId AS VARCHAR), '%Y%m%d') AS DATE) AS ds,
             e.currentConfirmedCount AS active_cases FROM e)
SELECT province, ds, arg_max(active_cases, pos) AS active_cases FROM d WHERE ds IS NOT NULL GROUP BY province, ds
"""
