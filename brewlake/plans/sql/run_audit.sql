-- Follows the paging rules: "records" has the published records of each run date.
, days AS (
  SELECT run_date FROM layer_runs UNION SELECT run_date FROM brewery_pages UNION SELECT snapshot_date FROM bronze_breweries
),
data AS (
  SELECT run_date, id FROM records
  UNION ALL
  SELECT snapshot_date, id FROM bronze_breweries WHERE snapshot_date NOT IN (SELECT run_date FROM records)
),
keys AS (
  SELECT run_date, count(*) AS n, count(*) <> count(DISTINCT id) AS broken FROM data GROUP BY run_date
),
states AS (
  SELECT run_date, layer, arg_max(state, (try_number, started_at, run_id)) AS state FROM layer_runs GROUP BY ALL
),
joined AS (
  SELECT d.run_date, coalesce(n, 0)::BIGINT AS bronze_rows,
    CASE WHEN n IS NULL THEN NULL WHEN broken THEN 'failed' ELSE 'passed' END AS gate,
    b.state AS bronze_state, s.state AS silver_state, g.state AS gold_state
  FROM days d LEFT JOIN keys k USING (run_date)
    LEFT JOIN states b ON b.run_date = d.run_date AND b.layer = 'bronze'
    LEFT JOIN states s ON s.run_date = d.run_date AND s.layer = 'silver'
    LEFT JOIN states g ON g.run_date = d.run_date AND g.layer = 'gold'
)
SELECT *, CASE WHEN bronze_state = 'success' AND bronze_rows = 0 THEN 'missing_data'
  WHEN bronze_rows > 0 AND bronze_state IS DISTINCT FROM 'success' THEN 'unconfirmed_data'
  WHEN gate = 'failed' AND (silver_state = 'success' OR gold_state = 'success') THEN 'published_despite_gate'
  WHEN gate = 'passed' AND gold_state IS DISTINCT FROM 'success' THEN 'unpublished'
  ELSE 'consistent' END AS finding
FROM joined
