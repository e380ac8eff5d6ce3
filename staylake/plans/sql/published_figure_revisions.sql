WITH keyed AS (
  SELECT *, date_trunc('month', scraped_date)::DATE AS month,
    loaded_at < date_trunc('month', scraped_date) + INTERVAL 1 MONTH AS in_time
  FROM listing_scrapes WHERE listing_id IS NOT NULL AND scraped_date IS NOT NULL),
aged AS (
  SELECT *, row_number() OVER (PARTITION BY listing_id, scraped_date ORDER BY
    loaded_at DESC NULLS LAST, scrape_id DESC NULLS LAST, source_file DESC NULLS LAST,
    host_id DESC NULLS LAST, host_name DESC NULLS LAST, host_since DESC NULLS LAST,
    host_is_superhost DESC NULLS LAST, host_neighbourhood DESC NULLS LAST,
    listing_neighbourhood DESC NULLS LAST, property_type DESC NULLS LAST, room_type DESC NULLS LAST,
    accommodates DESC NULLS LAST, price DESC NULLS LAST, has_availability DESC NULLS LAST,
    availability_30 DESC NULLS LAST) AS age
  FROM keyed),
states AS (
  SELECT *, 'current' AS state FROM aged WHERE age = 1
  UNION ALL
  SELECT *, 'published' AS state FROM aged WHERE in_time
  QUALIFY row_number() OVER (PARTITION BY listing_id, scraped_date ORDER BY age) = 1),
figures AS (
  SELECT listing_neighbourhood, month,
    count(DISTINCT listing_id) FILTER (state = 'published') AS listings_published,
    count(DISTINCT listing_id) FILTER (state = 'current') AS listings_current,
    sum((30 - availability_30) * price) FILTER (state = 'published' AND has_availability)::BIGINT AS revenue_published,
    sum((30 - availability_30) * price) FILTER (state = 'current' AND has_availability)::BIGINT AS revenue_current
  FROM states GROUP BY ALL)
SELECT *, CASE WHEN revenue_published <> 0 THEN 100.0::DOUBLE * (revenue_current - revenue_published) / revenue_published END
  AS revenue_change_pct
FROM figures
