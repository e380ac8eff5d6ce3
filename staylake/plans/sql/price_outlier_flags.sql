-- after: warehouse
, p AS (SELECT * FROM dedup_all WHERE price IS NOT NULL),
f AS (
  SELECT listing_neighbourhood, room_type,
    quantile_cont(price, 0.75) + 3 * (quantile_cont(price, 0.75) - quantile_cont(price, 0.25)) AS upper_fence
  FROM p GROUP BY 1, 2)
SELECT p.listing_id, p.scraped_date, p.listing_neighbourhood, p.room_type, p.price, f.upper_fence
FROM p JOIN f ON f.listing_neighbourhood IS NOT DISTINCT FROM p.listing_neighbourhood
  AND f.room_type IS NOT DISTINCT FROM p.room_type
WHERE p.price > f.upper_fence OR p.price < 1
