-- after: warehouse
, p AS (
  SELECT listing_id, scraped_date, price,
    lag(scraped_date) OVER (PARTITION BY listing_id ORDER BY scraped_date) AS previous_date,
    lag(price) OVER (PARTITION BY listing_id ORDER BY scraped_date) AS previous_price
  FROM dedup_all WHERE price IS NOT NULL)
SELECT listing_id, scraped_date, previous_date, previous_price, price,
  CASE WHEN previous_price <> 0 THEN 100.0 * (price - previous_price) / previous_price END AS change_pct
FROM p WHERE previous_price IS NOT NULL AND price <> previous_price
