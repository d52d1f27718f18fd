WITH passing AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
  FROM bronze_breweries GROUP BY snapshot_date HAVING count(*) = count(DISTINCT id)
),
marks AS (
  SELECT snapshot_date, id, address_2 IS NOT NULL AS s, brewery_type AS t, nullif(country, '') AS c,
    nullif(coalesce(state_province, state), '') AS r
  FROM bronze_breweries JOIN passing USING (snapshot_date)
),
pairs AS (
  SELECT p.snapshot_date, p.previous_date, coalesce(n.id, b.id) AS id, n.id IS NOT NULL AS now, b.id IS NOT NULL AS before,
    coalesce(n.s, false) AS ns, coalesce(b.s, false) AS bs, n.t AS nt, n.c AS nc, n.r AS nr, b.t AS bt, b.c AS bc, b.r AS br
  FROM passing p JOIN (SELECT snapshot_date AS d, id FROM marks UNION SELECT w.snapshot_date, m.id FROM marks m JOIN passing w ON w.previous_date = m.snapshot_date) k
      ON k.d = p.snapshot_date
    LEFT JOIN marks n ON n.snapshot_date = p.snapshot_date AND n.id = k.id
    LEFT JOIN marks b ON b.snapshot_date = p.previous_date AND b.id = k.id
  WHERE p.previous_date IS NOT NULL
),
causes AS (
  SELECT *, CASE WHEN ns AND NOT before THEN 'opened' WHEN bs AND NOT now THEN 'gone' WHEN ns <> bs THEN 'address'
    WHEN ns AND (nc IS DISTINCT FROM bc OR nr IS DISTINCT FROM br) THEN 'place' WHEN ns AND nt IS DISTINCT FROM bt THEN 'type' END AS cause
  FROM pairs
),
moves AS (
  SELECT snapshot_date, previous_date, nt AS brewery_type, nc AS country, nr AS region, cause, 1 AS a, 0 AS r FROM causes WHERE cause IS NOT NULL AND ns
  UNION ALL
  SELECT snapshot_date, previous_date, bt, bc, br, cause, 0, 1 FROM causes WHERE cause IS NOT NULL AND bs
)
SELECT snapshot_date, previous_date, brewery_type, country, region, cause, sum(a)::BIGINT AS added, sum(r)::BIGINT AS removed
FROM moves GROUP BY ALL
