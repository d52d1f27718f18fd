-- Follows the paging rules: "fin" has the final response of each page.
, sized AS (
  SELECT run_date, feed,
    status = 200 AND body IS NOT NULL AND coalesce(elements, 1) > 0 AS is_data,
    elements, octet_length(encode(body)) AS bytes
  FROM fin
),
per_feed AS (
  SELECT run_date, feed, count(*) FILTER (WHERE is_data) AS pages,
    count(*) FILTER (WHERE is_data AND elements IS NULL) AS broken_pages,
    coalesce(sum(bytes) FILTER (WHERE is_data), 0)::BIGINT AS body_bytes,
    coalesce(sum(elements) FILTER (WHERE is_data), 0)::BIGINT AS records
  FROM sized GROUP BY run_date, feed
),
rates AS (
  SELECT *, body_bytes / nullif(pages, 0) AS bytes_per_page, records / nullif(pages, 0) AS records_per_page
  FROM per_feed
)
SELECT *, lag(bytes_per_page) OVER w AS previous_bytes_per_page, lag(records_per_page) OVER w AS previous_records_per_page
FROM rates WINDOW w AS (PARTITION BY feed ORDER BY run_date)
