-- Paging rules over brewery_pages, stated independently of the Spark plan:
-- copies of a fetch_id count once, the final response of a page is its
-- highest attempt (then later fetched_at, then higher fetch_id), and the stop
-- page is the least candidate (1, or one past a data page) that is not itself
-- a data page.
WITH req AS (
  SELECT DISTINCT * FROM brewery_pages
),
outcome AS (
  SELECT *,
    CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
         THEN json_array_length(body) END AS elements
  FROM req
),
fin AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_date, feed, page
                                 ORDER BY attempt DESC, fetched_at DESC, fetch_id DESC) AS rn
    FROM outcome) WHERE rn = 1
),
data_page AS (
  SELECT run_date, feed, page FROM fin WHERE status = 200 AND elements >= 1 AND page >= 1
),
candidate AS (
  SELECT DISTINCT run_date, feed, 1 AS page FROM fin
  UNION
  SELECT run_date, feed, page + 1 FROM data_page
),
stop AS (
  SELECT c.run_date, c.feed, min(c.page) AS stop_page
  FROM candidate c ANTI JOIN data_page d USING (run_date, feed, page)
  GROUP BY ALL
),
feed_report AS (
  SELECT s.run_date, s.feed, s.stop_page, f.status AS stop_status,
    coalesce((SELECT sum(x.elements) FROM fin x
              WHERE x.run_date = s.run_date AND x.feed = s.feed
                AND x.page >= 1 AND x.page < s.stop_page), 0)::BIGINT AS records,
    CASE WHEN f.page IS NULL THEN 'no_end'
         WHEN f.status = 200 AND f.elements = 0 THEN 'ok' ELSE 'error' END AS verdict
  FROM stop s LEFT JOIN fin f ON f.run_date = s.run_date AND f.feed = s.feed AND f.page = s.stop_page
),
chosen AS (
  SELECT x.* FROM fin x JOIN feed_report r USING (run_date, feed)
  WHERE r.verdict = 'ok' AND x.page >= 1 AND x.page < r.stop_page
),
elem AS (
  SELECT c.run_date, c.feed, c.page, unnest(from_json(c.body, '["JSON"]')) AS e FROM chosen c
),
records AS (
  SELECT run_date, feed, page,
    e->>'id' AS id, e->>'name' AS name, e->>'brewery_type' AS brewery_type,
    e->>'address_1' AS address_1, e->>'address_2' AS address_2, e->>'address_3' AS address_3,
    e->>'city' AS city, e->>'state_province' AS state_province, e->>'postal_code' AS postal_code,
    e->>'country' AS country,
    CASE WHEN regexp_full_match(trim(e->>'longitude'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(e->>'longitude') AS DOUBLE) END AS longitude,
    CASE WHEN regexp_full_match(trim(e->>'latitude'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(e->>'latitude') AS DOUBLE) END AS latitude,
    e->>'phone' AS phone, e->>'website_url' AS website_url, e->>'state' AS state,
    e->>'street' AS street,
    e AS element
  FROM elem
)
