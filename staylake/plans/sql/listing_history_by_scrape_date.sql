-- after: warehouse
, c AS (
  SELECT *, CASE WHEN lag(scraped_date) OVER w IS NULL
      OR host_id IS DISTINCT FROM lag(host_id) OVER w
      OR listing_neighbourhood IS DISTINCT FROM lag(listing_neighbourhood) OVER w
      OR property_type IS DISTINCT FROM lag(property_type) OVER w
      OR room_type IS DISTINCT FROM lag(room_type) OVER w
      OR accommodates IS DISTINCT FROM lag(accommodates) OVER w
      OR price IS DISTINCT FROM lag(price) OVER w
      OR has_availability IS DISTINCT FROM lag(has_availability) OVER w THEN 1 ELSE 0 END AS starts
  FROM dedup_all WINDOW w AS (PARTITION BY listing_id ORDER BY scraped_date)),
g AS (SELECT *, sum(starts) OVER (PARTITION BY listing_id ORDER BY scraped_date) AS v FROM c),
v AS (
  SELECT listing_id, v, min(scraped_date) AS valid_from, count(*) AS scrapes FROM g GROUP BY 1, 2)
SELECT g.listing_id, g.host_id, g.listing_neighbourhood, g.property_type, g.room_type, g.accommodates, g.price,
  g.has_availability, v.valid_from, lead(v.valid_from) OVER (PARTITION BY v.listing_id ORDER BY v.valid_from) AS valid_to,
  CAST(v.scrapes AS INTEGER) AS scrapes
FROM v JOIN g ON g.listing_id = v.listing_id AND g.scraped_date = v.valid_from
