-- after: warehouse
, l AS (
  SELECT listing_id, max(scraped_date) AS last_scraped_date, min(scraped_date) AS first_scraped_date,
    CAST(count(DISTINCT date_trunc('month', scraped_date)) AS INTEGER) AS months_seen
  FROM dedup_all GROUP BY 1)
SELECT l.*, d.host_id, d.listing_neighbourhood, d.property_type, d.room_type, d.accommodates, d.price,
  d.has_availability
FROM l JOIN dedup_all d ON d.listing_id = l.listing_id AND d.scraped_date = l.last_scraped_date
