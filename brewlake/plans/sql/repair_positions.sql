WITH landed AS (
  SELECT id, country, coalesce(state_province, state) AS region,
    CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN trim(longitude)::DOUBLE END AS x,
    CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN trim(latitude)::DOUBLE END AS y
  FROM bronze_breweries
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM bronze_breweries) AND id IS NOT NULL
),
centre AS (
  SELECT country, region, median(x) AS cx, median(y) AS cy FROM landed
  WHERE abs(x) <= 180 AND abs(y) <= 90 GROUP BY ALL
),
measured AS (
  SELECT l.*, c.cx, c.cy,
    abs(x) <= 180 AND abs(y) <= 90 AND 6371 * acos(least(1, greatest(-1,
      sin(radians(y)) * sin(radians(cy)) + cos(radians(y)) * cos(radians(cy)) * cos(radians(x - cx))))) <= 1000 AS given,
    abs(y) <= 180 AND abs(x) <= 90 AND 6371 * acos(least(1, greatest(-1,
      sin(radians(x)) * sin(radians(cy)) + cos(radians(x)) * cos(radians(cy)) * cos(radians(y - cx))))) <= 1000 AS swapped
  FROM landed l LEFT JOIN centre c
    ON l.country IS NOT DISTINCT FROM c.country AND l.region IS NOT DISTINCT FROM c.region
)
SELECT id, CASE WHEN given THEN x WHEN swapped THEN y ELSE cx END AS longitude,
  CASE WHEN given THEN y WHEN swapped THEN x ELSE cy END AS latitude,
  CASE WHEN given THEN 'given' WHEN swapped THEN 'swapped' WHEN cx IS NOT NULL THEN 'centre' ELSE 'none' END AS source
FROM measured
