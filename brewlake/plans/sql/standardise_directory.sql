WITH input AS (
  SELECT DISTINCT * FROM bronze_breweries
  WHERE id IS NOT NULL AND snapshot_date = (SELECT max(snapshot_date) FROM bronze_breweries)
),
spelled AS (
  SELECT id, nullif(trim(nfc_normalize(brewery_type), e' \t\n\r\x0b\x0c'), '') AS t, nullif(trim(nfc_normalize(country), e' \t\n\r\x0b\x0c'), '') AS c,
    coalesce(nullif(trim(nfc_normalize(state_province), e' \t\n\r\x0b\x0c'), ''), nullif(trim(nfc_normalize(state), e' \t\n\r\x0b\x0c'), '')) AS r,
    lower(nullif(trim(nfc_normalize(city), e' \t\n\r\x0b\x0c'), '')) AS city
  FROM input
),
types AS (
  SELECT lower(t) AS k, t AS shown FROM spelled WHERE t IS NOT NULL GROUP BY t
  QUALIFY row_number() OVER (PARTITION BY lower(t) ORDER BY count(*) DESC, t) = 1
),
countries AS (
  SELECT lower(c) AS k, c AS shown FROM spelled WHERE c IS NOT NULL GROUP BY c
  QUALIFY row_number() OVER (PARTITION BY lower(c) ORDER BY count(*) DESC, c) = 1
),
regions AS (
  SELECT lower(c) AS c, lower(r) AS k, r AS shown FROM spelled WHERE r IS NOT NULL GROUP BY lower(c), r
  QUALIFY row_number() OVER (PARTITION BY lower(c), lower(r) ORDER BY count(*) DESC, r) = 1
),
shown AS (
  SELECT s.id, types.shown AS brewery_type, countries.shown AS country, regions.shown AS region, s.city
  FROM spelled s LEFT JOIN types ON types.k = lower(s.t) LEFT JOIN countries ON countries.k = lower(s.c)
    LEFT JOIN regions ON regions.c IS NOT DISTINCT FROM lower(s.c) AND regions.k = lower(s.r)
),
cities AS (
  SELECT country, city, region FROM shown WHERE country IS NOT NULL AND city IS NOT NULL AND region IS NOT NULL GROUP BY country, city, region
  QUALIFY row_number() OVER (PARTITION BY country, city ORDER BY count(*) DESC, region) = 1
)
SELECT id, brewery_type, country, coalesce(s.region, cities.region) AS region,
  s.region IS NULL AND cities.region IS NOT NULL AS region_filled
FROM shown s LEFT JOIN cities USING (country, city)
