-- Silver rows from the gated latest bronze, as read back from the stored
-- table ('' country or region reads back as null).  {address_2_filter} is
-- either "address_2 IS NOT NULL" or "TRUE".
SELECT
  id, name, brewery_type,
  nullif(country, '') AS country,
  nullif(coalesce(state_province, state), '') AS region,
  city, postal_code,
  coalesce(address_1, street) AS address_1,
  CASE WHEN address_2 IS NOT NULL OR address_3 IS NOT NULL
       THEN concat_ws(' ', coalesce(address_2, ''), coalesce(address_3, '')) END AS address_2,
  CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(trim(longitude) AS DOUBLE) END AS longitude,
  CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(trim(latitude) AS DOUBLE) END AS latitude,
  phone, website_url
FROM (SELECT DISTINCT * FROM ({latest_bronze}) WHERE {address_2_filter})
