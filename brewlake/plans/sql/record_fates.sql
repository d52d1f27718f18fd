-- Follows the paging rules: "fin" has final responses, "records" what reaches bronze.
, gate AS (
  SELECT run_date FROM records GROUP BY run_date HAVING count(*) = count(DISTINCT id)
),
landed AS (
  SELECT f.run_date, f.feed, f.page, r.verdict, r.stop_page, unnest(from_json(f.body, '["JSON"]')) AS e
  FROM fin f JOIN feed_report r USING (run_date, feed) WHERE f.elements >= 1
)
SELECT run_date, feed,
  CASE WHEN verdict <> 'ok' THEN 'feed_failed' WHEN page > stop_page THEN 'after_end'
    WHEN run_date NOT IN (SELECT run_date FROM gate) THEN 'gate_failed'
    WHEN e->>'address_2' IS NULL THEN 'no_address_2' ELSE 'in_gold' END AS fate,
  count(*)::BIGINT AS records
FROM landed GROUP BY ALL
