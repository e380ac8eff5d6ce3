WITH v AS (
  SELECT listing_neighbourhood, count(*) AS rows, count(DISTINCT listing_id) AS listings
  FROM listing_scrapes GROUP BY 1),
u AS (SELECT * FROM v WHERE listing_neighbourhood IS NULL
      OR listing_neighbourhood NOT IN (SELECT lga_name FROM area_codes))
SELECT u.listing_neighbourhood, u.rows, u.listings,
  (SELECT min(lga_code) FROM area_codes a WHERE lower(trim(a.lga_name)) = lower(trim(u.listing_neighbourhood)))
    AS suggested_lga_code
FROM u
