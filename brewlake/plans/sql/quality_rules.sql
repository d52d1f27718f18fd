-- One row per date and rule; the conditions are those of rows that break it.
WITH broken AS (
  SELECT *, id IS NOT NULL AND count(*) OVER (PARTITION BY snapshot_date, id) > 1 AS repeated FROM bronze_breweries
)
, counts AS (
  SELECT snapshot_date, count(*)::BIGINT AS checked, unnest([
    {'rule': 'filled:id', 'failures': count(*) FILTER (id IS NULL)},
    {'rule': 'unique:id', 'failures': count(*) FILTER (repeated)},
    {'rule': 'filled:name', 'failures': count(*) FILTER (name IS NULL)},
    {'rule': 'filled:brewery_type', 'failures': count(*) FILTER (brewery_type IS NULL)},
    {'rule': 'filled:city', 'failures': count(*) FILTER (city IS NULL)},
    {'rule': 'filled:state_province', 'failures': count(*) FILTER (state_province IS NULL)},
    {'rule': 'filled:country', 'failures': count(*) FILTER (country IS NULL)},
    {'rule': 'filled:postal_code', 'failures': count(*) FILTER (postal_code IS NULL)},
    {'rule': 'trimmed:name', 'failures': count(*) FILTER (trim(name, e' \t\n\r\x0b\x0c') <> name)},
    {'rule': 'trimmed:brewery_type', 'failures': count(*) FILTER (trim(brewery_type, e' \t\n\r\x0b\x0c') <> brewery_type)},
    {'rule': 'trimmed:city', 'failures': count(*) FILTER (trim(city, e' \t\n\r\x0b\x0c') <> city)},
    {'rule': 'trimmed:state_province', 'failures': count(*) FILTER (trim(state_province, e' \t\n\r\x0b\x0c') <> state_province)},
    {'rule': 'trimmed:country', 'failures': count(*) FILTER (trim(country, e' \t\n\r\x0b\x0c') <> country)},
    {'rule': 'trimmed:postal_code', 'failures': count(*) FILTER (trim(postal_code, e' \t\n\r\x0b\x0c') <> postal_code)},
    {'rule': 'listed:brewery_type', 'failures': count(*) FILTER (brewery_type NOT IN ('micro', 'brewpub', 'planning', 'nano', 'regional', 'contract', 'bar', 'large', 'proprietor', 'closed'))},
    {'rule': 'number:longitude', 'failures': count(*) FILTER (longitude IS NOT NULL AND NOT coalesce(regexp_matches(trim(longitude, e' \t\n\r\x0b\x0c'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND abs(try_cast(trim(longitude, e' \t\n\r\x0b\x0c') AS DOUBLE)) <= 180, false))},
    {'rule': 'number:latitude', 'failures': count(*) FILTER (latitude IS NOT NULL AND NOT coalesce(regexp_matches(trim(latitude, e' \t\n\r\x0b\x0c'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND abs(try_cast(trim(latitude, e' \t\n\r\x0b\x0c') AS DOUBLE)) <= 90, false))},
    {'rule': 'link:website_url', 'failures': count(*) FILTER (NOT regexp_matches(website_url, '^https?://', 'i'))},
    {'rule': 'same:street', 'failures': count(*) FILTER (street <> address_1)},
    {'rule': 'same:state', 'failures': count(*) FILTER (state <> state_province)}
  ], recursive := true) FROM broken GROUP BY snapshot_date
)
SELECT snapshot_date, rule, checked, failures::BIGINT AS failures,
  CASE WHEN failures = 0 THEN 'ok' WHEN rule IN ('filled:id', 'unique:id') THEN 'failed' ELSE 'warning' END AS verdict
FROM counts
