-- Bronze rows of the latest snapshot, kept only when that snapshot passes the
-- id gate (unique ids, null counted as one value, and no null id).
SELECT b.* EXCLUDE (snapshot_date)
FROM bronze_breweries b
WHERE b.snapshot_date = (SELECT max(snapshot_date) FROM bronze_breweries)
  AND (
    SELECT count(*) = count(DISTINCT id) + CASE WHEN count(*) FILTER (WHERE id IS NULL) > 0 THEN 1 ELSE 0 END
       AND count(*) FILTER (WHERE id IS NULL) = 0
    FROM bronze_breweries
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM bronze_breweries)
  )
