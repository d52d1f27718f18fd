"""Reference SQL, in DuckDB's dialect, for the jobs whose result SQL can state.

The texts run over views named after the input tables.  They are the test
suite's second opinion: each constant is compared row for row with the
Spark job of the same purpose.
"""

from __future__ import annotations

from brewlake.plans.sql import sql_text


def _fill(text: str, **parts: str) -> str:
    for key, value in parts.items():
        text = text.replace("{" + key + "}", value)
    return text


LATEST_BRONZE_SQL = sql_text("latest_bronze")

SILVER_SQL = _fill(sql_text("silver_rows"), latest_bronze=LATEST_BRONZE_SQL,
                   address_2_filter="address_2 IS NOT NULL")
SILVER_ALL_ROWS_SQL = _fill(sql_text("silver_rows"), latest_bronze=LATEST_BRONZE_SQL,
                            address_2_filter="TRUE")

GOLD_SQL = f"""
SELECT brewery_type, country, region, count(id) AS brewery_count
FROM ({SILVER_SQL}) GROUP BY ALL
"""
GOLD_ALL_ROWS_SQL = f"""
SELECT brewery_type, country, region, count(id) AS brewery_count
FROM ({SILVER_ALL_ROWS_SQL}) GROUP BY ALL
"""

PAGING_BASE_SQL = sql_text("paging_base")

PAGE_FEED_REPORT_SQL = PAGING_BASE_SQL + "SELECT * FROM feed_report"

EFFECTIVE_PAGES_SQL = PAGING_BASE_SQL + """
SELECT run_date, feed, page, fetch_id, attempt, status, fetched_at, elapsed_ms, body FROM fin
"""

BRONZE_INGEST_SQL = PAGING_BASE_SQL + "SELECT * EXCLUDE (element) FROM records"

INGEST_GATE_REPORT_SQL = PAGING_BASE_SQL + """
SELECT run_date, total_rows, distinct_ids, null_ids,
  CASE WHEN total_rows > distinct_ids THEN 'non_unique' WHEN null_ids > 0 THEN 'has_null' ELSE 'ok' END AS verdict
FROM (SELECT run_date, count(*)::BIGINT AS total_rows,
        (count(DISTINCT id) + CASE WHEN count(*) FILTER (WHERE id IS NULL) > 0 THEN 1 ELSE 0 END)::BIGINT AS distinct_ids,
        count(*) FILTER (WHERE id IS NULL)::BIGINT AS null_ids
      FROM records GROUP BY run_date)
"""

PAGE_RETRY_STATS_SQL = PAGING_BASE_SQL + """
SELECT run_date, feed, count(*)::BIGINT AS requests,
  count(*) FILTER (WHERE status <> 200)::BIGINT AS failed_requests,
  (SELECT count(*) FROM (SELECT page FROM req r2 WHERE r2.run_date = r.run_date AND r2.feed = r.feed
                         GROUP BY page HAVING count(*) > 1))::BIGINT AS retried_pages,
  sum(elapsed_ms)::BIGINT AS total_elapsed_ms,
  min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM req r GROUP BY run_date, feed
"""

BAD_RESPONSES_SQL = PAGING_BASE_SQL + """
SELECT o.fetch_id, o.run_date, o.feed, o.page, o.attempt, o.status,
  CASE WHEN o.status <> 200 THEN 'http_status' ELSE 'bad_json' END AS reason,
  EXISTS (SELECT 1 FROM outcome b WHERE b.run_date = o.run_date AND b.feed = o.feed
          AND b.page = o.page AND b.attempt > o.attempt AND b.status = 200
          AND b.elements IS NOT NULL) AS superseded,
  coalesce(o.page > (SELECT s.stop_page FROM stop s WHERE s.run_date = o.run_date AND s.feed = o.feed), FALSE) AS past_end
FROM outcome o
WHERE o.status <> 200 OR o.elements IS NULL
"""

IGNORED_PAGES_REPORT_SQL = PAGING_BASE_SQL + """
SELECT x.run_date, x.feed, count(DISTINCT x.page)::BIGINT AS ignored_pages,
  coalesce(sum(x.elements) FILTER (WHERE x.status = 200 AND x.elements IS NOT NULL), 0)::BIGINT AS ignored_records,
  count(*) FILTER (WHERE x.status <> 200)::BIGINT AS ignored_errors
FROM fin x JOIN stop s USING (run_date, feed)
WHERE x.page > s.stop_page
GROUP BY ALL
"""

LATE_PAGE_ARRIVALS_SQL = PAGING_BASE_SQL + """
SELECT run_date, feed, page, fetched_at, status,
  floor((epoch(fetched_at) - epoch(run_date::TIMESTAMP)) / 3600)::BIGINT AS delay_hours
FROM fin WHERE CAST(timezone('UTC', fetched_at) AS DATE) > run_date
"""

BODY_KEY_DRIFT_SQL = PAGING_BASE_SQL + """
, declared AS (
  SELECT unnest(['id', 'name', 'brewery_type', 'address_1', 'address_2', 'address_3', 'city',
                 'state_province', 'postal_code', 'country', 'longitude', 'latitude', 'phone',
                 'website_url', 'state', 'street']) AS key
),
rec AS (SELECT row_number() OVER () AS rid, run_date, json_keys(element) AS ks FROM records)
SELECT run_date, key, kind, count(*)::BIGINT AS records FROM (
  SELECT r.run_date, d.key, 'missing' AS kind FROM rec r CROSS JOIN declared d
  WHERE NOT list_contains(r.ks, d.key)
  UNION ALL
  SELECT run_date, k AS key, 'undeclared' AS kind FROM (SELECT run_date, unnest(ks) AS k FROM rec)
  WHERE k NOT IN (SELECT key FROM declared)
) GROUP BY ALL
"""

_NUMERIC = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"

KEY_REPORT_BY_DATE_SQL = """
SELECT snapshot_date, total_rows, distinct_ids, null_ids,
  CASE WHEN total_rows > distinct_ids THEN 'non_unique' WHEN null_ids > 0 THEN 'has_null' ELSE 'ok' END AS verdict
FROM (SELECT snapshot_date, count(*)::BIGINT AS total_rows,
        (count(DISTINCT id) + CASE WHEN count(*) FILTER (WHERE id IS NULL) > 0 THEN 1 ELSE 0 END)::BIGINT AS distinct_ids,
        count(*) FILTER (WHERE id IS NULL)::BIGINT AS null_ids
      FROM bronze_breweries GROUP BY snapshot_date)
"""

EXACT_DUPLICATE_ROWS_SQL = """
SELECT snapshot_date, count(*)::BIGINT AS total_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_breweries b2 WHERE b2.snapshot_date = b.snapshot_date))::BIGINT AS distinct_rows,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_breweries b3 WHERE b3.snapshot_date = b.snapshot_date)))::BIGINT AS removed_rows
FROM bronze_breweries b GROUP BY snapshot_date
"""

DUPLICATE_IDS_SQL = """
SELECT snapshot_date, id, count(*)::BIGINT AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_breweries x
                         WHERE x.snapshot_date = b.snapshot_date AND x.id = b.id))::BIGINT AS distinct_rows
FROM bronze_breweries b WHERE id IS NOT NULL GROUP BY snapshot_date, id HAVING count(*) > 1
"""

BRONZE_QUARANTINE_SQL = """
SELECT snapshot_date, id, name,
  CASE WHEN id IS NULL THEN 'null_id' ELSE 'repeated_id' END AS reason
FROM (SELECT *, count(*) OVER (PARTITION BY snapshot_date, id) AS n FROM bronze_breweries)
WHERE id IS NULL OR n > 1
"""

ALIAS_AGREEMENT_SQL = """
SELECT snapshot_date, pair,
  count(*) FILTER (WHERE a IS NULL AND b IS NULL)::BIGINT AS both_null,
  count(*) FILTER (WHERE a IS NOT NULL AND b IS NULL)::BIGINT AS first_only,
  count(*) FILTER (WHERE a IS NULL AND b IS NOT NULL)::BIGINT AS second_only,
  count(*) FILTER (WHERE a = b)::BIGINT AS equal,
  count(*) FILTER (WHERE a <> b)::BIGINT AS differ
FROM (SELECT snapshot_date, 'region' AS pair, state_province AS a, state AS b FROM bronze_breweries
      UNION ALL
      SELECT snapshot_date, 'street', address_1, street FROM bronze_breweries)
GROUP BY ALL
"""

_PROFILED = ["id", "name", "brewery_type", "address_1", "address_2", "address_3", "city",
             "state_province", "postal_code", "country", "longitude", "latitude", "phone",
             "website_url", "state", "street", "updated_at"]

COLUMN_NULL_PROFILE_SQL = """
SELECT snapshot_date, column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE v IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE v = '')::BIGINT AS empties,
  count(*) FILTER (WHERE v <> '' AND regexp_full_match(v, '\\s+'))::BIGINT AS blanks
FROM (""" + "\nUNION ALL\n".join(
    f"SELECT snapshot_date, '{c}' AS column_name, {c} AS v FROM bronze_breweries" for c in _PROFILED
) + """)
GROUP BY ALL
"""

COORDINATE_QUALITY_SQL = f"""
SELECT snapshot_date, class, count(*)::BIGINT AS rows FROM (
  SELECT snapshot_date,
    CASE WHEN longitude IS NULL OR latitude IS NULL THEN 'missing'
         WHEN NOT regexp_full_match(trim(longitude), {_NUMERIC})
           OR NOT regexp_full_match(trim(latitude), {_NUMERIC}) THEN 'unparsable'
         WHEN CAST(trim(latitude) AS DOUBLE) NOT BETWEEN -90 AND 90
           OR CAST(trim(longitude) AS DOUBLE) NOT BETWEEN -180 AND 180 THEN 'out_of_range'
         ELSE 'valid' END AS class
  FROM bronze_breweries) GROUP BY ALL
"""

BREWERY_TYPE_VALUES_SQL = """
SELECT snapshot_date, brewery_type, count(*)::BIGINT AS rows FROM bronze_breweries GROUP BY ALL
"""

MISSING_SNAPSHOT_DATES_SQL = """
WITH d AS (SELECT DISTINCT snapshot_date FROM bronze_breweries),
days AS (SELECT CAST(x AS DATE) AS day FROM range((SELECT min(snapshot_date) FROM d),
                                                (SELECT max(snapshot_date) FROM d) + INTERVAL 1 DAY,
                                                INTERVAL 1 DAY) t(x))
SELECT day AS missing_date,
  (SELECT max(snapshot_date) FROM d WHERE snapshot_date < day) AS previous_date,
  (SELECT min(snapshot_date) FROM d WHERE snapshot_date > day) AS next_date
FROM days WHERE day NOT IN (SELECT snapshot_date FROM d)
"""

POSTAL_CODE_SHAPES_SQL = """
SELECT country, regexp_replace(regexp_replace(postal_code, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') AS shape,
  count(*)::BIGINT AS rows
FROM bronze_breweries WHERE snapshot_date = (SELECT max(snapshot_date) FROM bronze_breweries)
GROUP BY ALL
"""

CHAIN_NAME_COUNTS_SQL = """
SELECT name, count(DISTINCT id)::BIGINT AS breweries, count(DISTINCT country)::BIGINT AS countries
FROM bronze_breweries
WHERE snapshot_date = (SELECT max(snapshot_date) FROM bronze_breweries)
  AND id IS NOT NULL AND name IS NOT NULL
GROUP BY name HAVING count(DISTINCT id) >= 5
"""

LAYER_RUN_SUMMARY_SQL = """
SELECT run_date, layer,
  count(*) FILTER (WHERE try_number >= 1)::BIGINT AS tries,
  arg_max(state, (try_number, started_at)) AS final_state,
  coalesce(sum(floor(epoch_us(ended_at) / 1e6 - epoch_us(started_at) / 1e6))
           FILTER (WHERE ended_at IS NOT NULL), 0)::BIGINT AS seconds,
  min(started_at) AS first_started_at, max(ended_at) AS last_ended_at
FROM layer_runs GROUP BY ALL
"""

RESTART_PLAN_SQL = """
WITH latest AS (
  SELECT run_date, layer, arg_max(state, (try_number, started_at)) AS state,
         count(*) FILTER (WHERE try_number >= 1)::BIGINT AS tries
  FROM layer_runs GROUP BY ALL
),
grid AS (
  SELECT d.run_date, l.layer, l.pos FROM (SELECT DISTINCT run_date FROM layer_runs) d
  CROSS JOIN (VALUES ('bronze', 1), ('silver', 2), ('gold', 3)) l(layer, pos)
),
todo AS (
  SELECT g.run_date, g.layer, g.pos, x.state, coalesce(x.tries, 0) AS tries
  FROM grid g LEFT JOIN latest x USING (run_date, layer)
  WHERE x.state IS NULL OR x.state <> 'success'
)
SELECT run_date, layer, state AS last_state, tries::BIGINT AS tries
FROM (SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY pos) AS rn FROM todo) WHERE rn = 1
"""

_LATEST_ALL_ROWS = f"({SILVER_ALL_ROWS_SQL})"
_LATEST_FILTERED = f"({SILVER_SQL})"

GOLD_ROLLUP_SQL = f"""
SELECT 'type_location' AS level, brewery_type, country, region, count(id)::BIGINT AS brewery_count FROM {_LATEST_FILTERED} GROUP BY brewery_type, country, region
UNION ALL SELECT 'location', NULL, country, region, count(id) FROM {_LATEST_FILTERED} GROUP BY country, region
UNION ALL SELECT 'country', NULL, country, NULL, count(id) FROM {_LATEST_FILTERED} GROUP BY country
UNION ALL SELECT 'total', NULL, NULL, NULL, count(id) FROM {_LATEST_FILTERED} HAVING count(*) > 0
"""

LOCATION_PARTITION_SIZES_SQL = f"""
SELECT country, region, rows, rows / sum(rows) OVER () AS share,
  rank() OVER (ORDER BY rows DESC)::INTEGER AS size_rank
FROM (SELECT country, region, count(*)::BIGINT AS rows FROM {_LATEST_FILTERED} GROUP BY ALL)
"""

BREWERIES_PER_COUNTRY_SQL = f"""
SELECT country, count(id)::BIGINT AS breweries FROM {_LATEST_ALL_ROWS} GROUP BY country
"""

TYPE_SHARE_BY_COUNTRY_SQL = f"""
SELECT country, brewery_type, breweries, breweries / sum(breweries) OVER (PARTITION BY country) AS share
FROM (SELECT country, brewery_type, count(*)::BIGINT AS breweries FROM {_LATEST_ALL_ROWS} GROUP BY ALL)
"""

TOP_REGIONS_PER_COUNTRY_SQL = f"""
SELECT country, rank, region, breweries FROM (
  SELECT country, region, breweries,
    row_number() OVER (PARTITION BY country ORDER BY breweries DESC, region ASC NULLS LAST)::INTEGER AS rank
  FROM (SELECT country, region, count(*)::BIGINT AS breweries FROM {_LATEST_ALL_ROWS} GROUP BY ALL))
WHERE rank <= 3
"""

CITY_COUNTS_SQL = f"""
SELECT country, region, city, count(*)::BIGINT AS breweries FROM {_LATEST_ALL_ROWS} GROUP BY ALL
"""

COORDINATE_GRID_COUNTS_SQL = f"""
SELECT floor(latitude)::INTEGER AS cell_lat, floor(longitude)::INTEGER AS cell_lon, count(*)::BIGINT AS breweries
FROM {_LATEST_ALL_ROWS}
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY ALL
"""

GOLD_PIVOT_BY_TYPE_SQL = f"""
SELECT country, region,
  count(*) FILTER (WHERE brewery_type = 'micro')::BIGINT AS micro,
  count(*) FILTER (WHERE brewery_type = 'brewpub')::BIGINT AS brewpub,
  count(*) FILTER (WHERE brewery_type = 'planning')::BIGINT AS planning,
  count(*) FILTER (WHERE brewery_type = 'nano')::BIGINT AS nano,
  count(*) FILTER (WHERE brewery_type = 'regional')::BIGINT AS regional,
  count(*) FILTER (WHERE brewery_type = 'contract')::BIGINT AS contract,
  count(*) FILTER (WHERE brewery_type = 'bar')::BIGINT AS bar,
  count(*) FILTER (WHERE brewery_type = 'large')::BIGINT AS large,
  count(*) FILTER (WHERE brewery_type = 'proprietor')::BIGINT AS proprietor,
  count(*) FILTER (WHERE brewery_type = 'closed')::BIGINT AS closed,
  count(*) FILTER (WHERE brewery_type IS NULL OR brewery_type NOT IN
    ('micro', 'brewpub', 'planning', 'nano', 'regional', 'contract', 'bar', 'large', 'proprietor', 'closed'))::BIGINT AS other_types,
  count(*)::BIGINT AS total
FROM {_LATEST_ALL_ROWS} GROUP BY ALL
"""

CONTACT_COMPLETENESS_SQL = f"""
SELECT country, count(*)::BIGINT AS breweries,
  count(*) FILTER (WHERE phone IS NOT NULL AND phone <> '')::BIGINT AS with_phone,
  count(*) FILTER (WHERE website_url IS NOT NULL AND website_url <> '')::BIGINT AS with_website,
  count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL)::BIGINT AS with_coordinates
FROM {_LATEST_ALL_ROWS} GROUP BY country
"""

# Silver of every date that passes its own gate, dated.
SILVER_ALL_DATES_SQL = f"""
WITH gate AS (
  SELECT snapshot_date FROM bronze_breweries GROUP BY snapshot_date
  HAVING count(*) = count(DISTINCT id) AND count(*) FILTER (WHERE id IS NULL) = 0
)
SELECT snapshot_date, id, name, brewery_type,
  nullif(country, '') AS country,
  nullif(coalesce(state_province, state), '') AS region,
  city, postal_code,
  coalesce(address_1, street) AS address_1,
  CASE WHEN address_2 IS NOT NULL OR address_3 IS NOT NULL
       THEN concat_ws(' ', coalesce(address_2, ''), coalesce(address_3, '')) END AS address_2,
  CASE WHEN regexp_full_match(trim(longitude), {_NUMERIC}) THEN CAST(trim(longitude) AS DOUBLE) END AS longitude,
  CASE WHEN regexp_full_match(trim(latitude), {_NUMERIC}) THEN CAST(trim(latitude) AS DOUBLE) END AS latitude,
  phone, website_url
FROM (SELECT DISTINCT * FROM bronze_breweries WHERE snapshot_date IN (SELECT snapshot_date FROM gate))
WHERE address_2 IS NOT NULL
"""

BACKFILL_GOLD_HISTORY_SQL = f"""
SELECT snapshot_date, brewery_type, country, region, count(id)::BIGINT AS brewery_count
FROM ({SILVER_ALL_DATES_SQL}) GROUP BY ALL
"""

GOLD_DAY_OVER_DAY_SQL = f"""
WITH g AS ({BACKFILL_GOLD_HISTORY_SQL}),
d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
      FROM (SELECT DISTINCT snapshot_date FROM g)),
keys AS (
  SELECT d.snapshot_date, d.previous_date, g.brewery_type, g.country, g.region
  FROM d JOIN g ON g.snapshot_date = d.snapshot_date OR g.snapshot_date = d.previous_date
  WHERE d.previous_date IS NOT NULL
  GROUP BY ALL
)
SELECT k.snapshot_date, k.previous_date, k.brewery_type, k.country, k.region,
  coalesce(n.brewery_count, 0) AS count_now, coalesce(b.brewery_count, 0) AS count_before,
  coalesce(n.brewery_count, 0) - coalesce(b.brewery_count, 0) AS delta
FROM keys k
LEFT JOIN g n ON n.snapshot_date = k.snapshot_date AND n.brewery_type IS NOT DISTINCT FROM k.brewery_type
  AND n.country IS NOT DISTINCT FROM k.country AND n.region IS NOT DISTINCT FROM k.region
LEFT JOIN g b ON b.snapshot_date = k.previous_date AND b.brewery_type IS NOT DISTINCT FROM k.brewery_type
  AND b.country IS NOT DISTINCT FROM k.country AND b.region IS NOT DISTINCT FROM k.region
"""

_CONTENT = ("id, name, brewery_type, address_1, address_2, address_3, city, state_province, "
            "postal_code, country, longitude, latitude, phone, website_url, state, street")

_PAIRS = """
d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
      FROM (SELECT DISTINCT snapshot_date FROM bronze_breweries))
"""

SNAPSHOT_DIFF_SQL = f"""
WITH {_PAIRS},
c AS (SELECT DISTINCT snapshot_date, {_CONTENT} FROM bronze_breweries WHERE id IS NOT NULL),
ids AS (SELECT DISTINCT snapshot_date, id FROM c),
cand AS (
  SELECT d.snapshot_date, d.previous_date, i.id FROM d JOIN ids i
    ON i.snapshot_date = d.snapshot_date OR i.snapshot_date = d.previous_date
  WHERE d.previous_date IS NOT NULL GROUP BY ALL
)
SELECT snapshot_date, previous_date, id, change FROM (
  SELECT k.*,
    CASE
      WHEN NOT EXISTS (SELECT 1 FROM ids p WHERE p.snapshot_date = k.previous_date AND p.id = k.id) THEN 'added'
      WHEN NOT EXISTS (SELECT 1 FROM ids n WHERE n.snapshot_date = k.snapshot_date AND n.id = k.id) THEN 'removed'
      WHEN EXISTS (
        (SELECT * EXCLUDE (snapshot_date) FROM c WHERE c.snapshot_date = k.snapshot_date AND c.id = k.id
         EXCEPT SELECT * EXCLUDE (snapshot_date) FROM c WHERE c.snapshot_date = k.previous_date AND c.id = k.id)
        UNION ALL
        (SELECT * EXCLUDE (snapshot_date) FROM c WHERE c.snapshot_date = k.previous_date AND c.id = k.id
         EXCEPT SELECT * EXCLUDE (snapshot_date) FROM c WHERE c.snapshot_date = k.snapshot_date AND c.id = k.id)
      ) THEN 'changed' END AS change
  FROM cand k) WHERE change IS NOT NULL
"""

BREWERY_LIFETIMES_SQL = """
WITH d AS (SELECT DISTINCT snapshot_date FROM bronze_breweries),
s AS (SELECT id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
             count(DISTINCT snapshot_date)::BIGINT AS days_present
      FROM bronze_breweries WHERE id IS NOT NULL GROUP BY id)
SELECT id, first_seen, last_seen, days_present,
  ((SELECT count(*) FROM d WHERE d.snapshot_date > s.first_seen AND d.snapshot_date < s.last_seen)
   - greatest(days_present - 2, 0))::BIGINT AS gaps
FROM s
"""

CHURN_BY_COUNTRY_SQL = f"""
WITH {_PAIRS},
seen AS (SELECT DISTINCT snapshot_date, id, country FROM bronze_breweries WHERE id IS NOT NULL),
ids AS (SELECT DISTINCT snapshot_date, id FROM seen),
opened AS (
  SELECT d.snapshot_date, s.country, s.id FROM d JOIN seen s ON s.snapshot_date = d.snapshot_date
  WHERE d.previous_date IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM ids p WHERE p.snapshot_date = d.previous_date AND p.id = s.id)
),
closed AS (
  SELECT d.snapshot_date, s.country, s.id FROM d JOIN seen s ON s.snapshot_date = d.previous_date
  WHERE NOT EXISTS (SELECT 1 FROM ids n WHERE n.snapshot_date = d.snapshot_date AND n.id = s.id)
)
SELECT snapshot_date, country, count(*) FILTER (WHERE k = 'o')::BIGINT AS opened,
       count(*) FILTER (WHERE k = 'c')::BIGINT AS closed
FROM (SELECT *, 'o' AS k FROM opened UNION ALL SELECT *, 'c' FROM closed) GROUP BY ALL
"""

_SINGLE_ROW_PAIRS = f"""
WITH {_PAIRS},
one AS (
  SELECT snapshot_date, id, any_value(b) AS r FROM (
    SELECT DISTINCT snapshot_date, id, b FROM (
      SELECT snapshot_date, id, struct_pack(name, brewery_type, address_1, address_2, address_3, city,
        state_province, postal_code, country, longitude, latitude, phone, website_url, state, street,
        updated_at) AS b FROM bronze_breweries WHERE id IS NOT NULL))
  GROUP BY ALL HAVING count(*) = 1
),
pairs AS (
  SELECT d.snapshot_date, n.id, n.r AS now, p.r AS before FROM d
  JOIN one n ON n.snapshot_date = d.snapshot_date
  JOIN one p ON p.snapshot_date = d.previous_date AND p.id = n.id
)
"""

ATTRIBUTE_CHANGE_COUNTS_SQL = _SINGLE_ROW_PAIRS + """
SELECT snapshot_date, column_name, count(*)::BIGINT AS changes FROM (
  SELECT snapshot_date, unnest(['name', 'brewery_type', 'address_1', 'address_2', 'address_3', 'city',
      'state_province', 'postal_code', 'country', 'longitude', 'latitude', 'phone', 'website_url',
      'state', 'street']) AS column_name,
    unnest([now.name IS DISTINCT FROM before.name, now.brewery_type IS DISTINCT FROM before.brewery_type,
      now.address_1 IS DISTINCT FROM before.address_1, now.address_2 IS DISTINCT FROM before.address_2,
      now.address_3 IS DISTINCT FROM before.address_3, now.city IS DISTINCT FROM before.city,
      now.state_province IS DISTINCT FROM before.state_province,
      now.postal_code IS DISTINCT FROM before.postal_code, now.country IS DISTINCT FROM before.country,
      now.longitude IS DISTINCT FROM before.longitude, now.latitude IS DISTINCT FROM before.latitude,
      now.phone IS DISTINCT FROM before.phone, now.website_url IS DISTINCT FROM before.website_url,
      now.state IS DISTINCT FROM before.state, now.street IS DISTINCT FROM before.street]) AS changed
  FROM pairs) WHERE changed GROUP BY ALL
"""

TYPE_TRANSITIONS_SQL = _SINGLE_ROW_PAIRS + """
SELECT before.brewery_type AS from_type, now.brewery_type AS to_type, count(*)::BIGINT AS transitions
FROM pairs WHERE now.brewery_type IS DISTINCT FROM before.brewery_type GROUP BY ALL
"""

BREWERY_HISTORY_VERSIONS_SQL = f"""
WITH one AS (
  SELECT snapshot_date, id, any_value(c) AS c FROM (
    SELECT DISTINCT snapshot_date, id, struct_pack({_CONTENT.replace('id, ', '', 1)}) AS c
    FROM bronze_breweries WHERE id IS NOT NULL)
  GROUP BY ALL HAVING count(*) = 1
),
flagged AS (
  SELECT *, CASE WHEN lag(c) OVER w IS NULL OR lag(c) OVER w IS DISTINCT FROM c THEN 1 ELSE 0 END AS new
  FROM one WINDOW w AS (PARTITION BY id ORDER BY snapshot_date)
),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY id ORDER BY snapshot_date) AS v FROM flagged)
SELECT id, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to,
  max(snapshot_date) = (SELECT max(snapshot_date) FROM bronze_breweries) AS is_current,
  any_value(c).name AS name, any_value(c).brewery_type AS brewery_type, any_value(c).address_1 AS address_1,
  any_value(c).address_2 AS address_2, any_value(c).address_3 AS address_3, any_value(c).city AS city,
  any_value(c).state_province AS state_province, any_value(c).postal_code AS postal_code,
  any_value(c).country AS country, any_value(c).longitude AS longitude, any_value(c).latitude AS latitude,
  any_value(c).phone AS phone, any_value(c).website_url AS website_url, any_value(c).state AS state,
  any_value(c).street AS street
FROM numbered GROUP BY id, v
"""

CURRENT_DIRECTORY_UPSERT_SQL = """
SELECT id, min(snapshot_date) OVER (PARTITION BY id) AS first_seen, snapshot_date AS last_seen,
  snapshot_date < (SELECT max(snapshot_date) FROM bronze_breweries) AS is_deleted,
  name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country,
  longitude, latitude, phone, website_url, state, street, updated_at
FROM bronze_breweries WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC, updated_at DESC NULLS LAST,
                                                  phone DESC NULLS LAST) = 1
"""

_PAGES_SILVER = """
, gate AS (
  SELECT run_date FROM records GROUP BY run_date
  HAVING count(*) = count(DISTINCT id) AND count(*) FILTER (WHERE id IS NULL) = 0
),
psilver AS (
  SELECT run_date, id, brewery_type, nullif(country, '') AS country,
         nullif(coalesce(state_province, state), '') AS region
  FROM (SELECT DISTINCT * EXCLUDE (element) FROM records WHERE run_date IN (SELECT run_date FROM gate))
  WHERE address_2 IS NOT NULL
)
"""

GOLD_FROM_PAGES_ALL_DATES_SQL = PAGING_BASE_SQL + _PAGES_SILVER + """
SELECT run_date, brewery_type, country, region, count(id)::BIGINT AS brewery_count
FROM psilver GROUP BY ALL
"""

DAILY_REFRESH_SQL = PAGING_BASE_SQL + _PAGES_SILVER + """
SELECT brewery_type, country, region, count(id)::BIGINT AS brewery_count
FROM psilver WHERE run_date = (SELECT min(run_date) FROM brewery_pages) GROUP BY ALL
"""

STREAM_GOLD_COUNTS_SQL = PAGING_BASE_SQL + """
SELECT run_date, brewery_type, country, coalesce(state_province, state) AS region,
  count(DISTINCT id)::BIGINT AS brewery_count
FROM records WHERE id IS NOT NULL AND address_2 IS NOT NULL GROUP BY ALL
"""

STREAM_CURRENT_DIRECTORY_KEYS_SQL = PAGING_BASE_SQL + """
SELECT id, run_date AS last_run_date, count(*)::BIGINT AS records
FROM records WHERE id IS NOT NULL
GROUP BY id, run_date
QUALIFY run_date = max(run_date) OVER (PARTITION BY id)
"""

STREAM_PAGE_HEALTH_SQL = """
SELECT run_date, feed, time_bucket(INTERVAL 1 HOUR, fetched_at) AS window_start,
  count(*)::BIGINT AS requests, count(*) FILTER (WHERE status <> 200)::BIGINT AS failures,
  sum(elapsed_ms)::BIGINT AS elapsed_ms_total
FROM (SELECT DISTINCT * FROM brewery_pages) GROUP BY ALL
"""

# Components by recursive propagation of the least id over shared keys.
DUPLICATE_BREWERY_CLUSTERS_SQL = """
WITH RECURSIVE r AS (
  SELECT * FROM bronze_breweries
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM bronze_breweries) AND id IS NOT NULL
),
keys AS (
  SELECT DISTINCT id, key FROM (
    SELECT id, CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10
                    THEN 'p:' || regexp_replace(phone, '[^0-9]', '', 'g') END AS key FROM r
    UNION ALL
    SELECT id, 'w:' || nullif(
      regexp_replace(regexp_replace(regexp_replace(
        trim(translate(website_url, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')),
        '^https?://', ''), '^www\\.', ''), '/+$', ''), '') FROM r
  ) WHERE key IS NOT NULL
),
links AS (
  SELECT DISTINCT a.id AS src, b.id AS dst FROM keys a JOIN keys b USING (key)
),
reach(src, dst) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON l.src = r.dst
),
comp AS (SELECT src AS id, min(dst) AS cluster_id, count(DISTINCT dst) AS cluster_size FROM reach GROUP BY src)
SELECT id, cluster_id, cluster_size::BIGINT AS cluster_size FROM comp WHERE cluster_size >= 2
"""

FEED_RECORD_TREND_SQL = PAGING_BASE_SQL + """
, usual AS (SELECT feed, median(records) AS median_records FROM feed_report WHERE verdict = 'ok' GROUP BY feed)
SELECT r.run_date, r.feed, r.records, r.verdict, u.median_records,
  CASE WHEN u.median_records > 0 THEN r.records / u.median_records END AS ratio,
  coalesce(CASE WHEN u.median_records > 0 THEN r.records / u.median_records END < 0.5, FALSE) AS shrunk
FROM feed_report r LEFT JOIN usual u USING (feed)
"""

SILVER_LOCATION_DRIFT_SQL = f"""
WITH loc AS (
  SELECT snapshot_date, country, region, count(*) AS n FROM ({SILVER_ALL_DATES_SQL}) GROUP BY ALL
),
d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
      FROM (SELECT DISTINCT snapshot_date FROM loc))
SELECT d.snapshot_date, d.previous_date, n.country, n.region, 'appeared' AS change, n.n::BIGINT AS breweries
FROM d JOIN loc n ON n.snapshot_date = d.snapshot_date
WHERE d.previous_date IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM loc p WHERE p.snapshot_date = d.previous_date
    AND p.country IS NOT DISTINCT FROM n.country AND p.region IS NOT DISTINCT FROM n.region)
UNION ALL
SELECT d.snapshot_date, d.previous_date, p.country, p.region, 'vanished', p.n::BIGINT
FROM d JOIN loc p ON p.snapshot_date = d.previous_date
WHERE NOT EXISTS (
  SELECT 1 FROM loc n WHERE n.snapshot_date = d.snapshot_date
    AND n.country IS NOT DISTINCT FROM p.country AND n.region IS NOT DISTINCT FROM p.region)
"""

LAYER_LATENCY_TREND_SQL = """
WITH d AS (
  SELECT run_date, layer,
    arg_max(ended_at, (try_number, started_at)) FILTER (WHERE state = 'success') AS succeeded_at,
    count(*) FILTER (WHERE try_number >= 1)::BIGINT AS tries
  FROM layer_runs GROUP BY ALL
),
m AS (
  SELECT *, floor((epoch(succeeded_at) - epoch(run_date::TIMESTAMP)) / 60)::BIGINT AS minutes_to_success FROM d
)
SELECT run_date, layer, tries, succeeded_at, minutes_to_success,
  lag(minutes_to_success) OVER (PARTITION BY layer ORDER BY run_date) AS previous_minutes,
  minutes_to_success - lag(minutes_to_success) OVER (PARTITION BY layer ORDER BY run_date) AS change_minutes
FROM m
"""

DIRECTORY_MERGE_KEYS_SQL = PAGING_BASE_SQL + """
, dated AS (
  SELECT id, snapshot_date AS d, 'bronze' AS source FROM bronze_breweries WHERE id IS NOT NULL
  UNION ALL
  SELECT id, run_date, 'pages' FROM records WHERE id IS NOT NULL
)
SELECT id, d AS last_seen, arg_max(source, source) AS source
FROM dated GROUP BY id, d
QUALIFY d = max(d) OVER (PARTITION BY id)
"""

FEED_BODY_SIZE_TREND_SQL = PAGING_BASE_SQL + sql_text("feed_body_size_trend")

RUN_AUDIT_SQL = PAGING_BASE_SQL + sql_text("run_audit")

RECORD_FATES_SQL = PAGING_BASE_SQL + sql_text("record_fates")

COMPLETE_FETCHED_DAYS_SQL = PAGING_BASE_SQL + sql_text("complete_fetched_days")
