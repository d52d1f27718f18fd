WITH version AS (
  SELECT snapshot_date AS version_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
  FROM bronze_breweries GROUP BY snapshot_date HAVING count(*) = count(DISTINCT id)
),
calendar AS (
  SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS read_date FROM bronze_breweries
)
SELECT c.read_date, v.version_date, b.brewery_type, nullif(b.country, '') AS country,
  nullif(coalesce(b.state_province, b.state), '') AS region, count(*)::BIGINT AS brewery_count
FROM calendar c
JOIN version v ON c.read_date >= v.version_date AND (v.next_date IS NULL OR c.read_date < v.next_date)
JOIN bronze_breweries b ON b.snapshot_date = v.version_date AND b.address_2 IS NOT NULL
GROUP BY ALL
