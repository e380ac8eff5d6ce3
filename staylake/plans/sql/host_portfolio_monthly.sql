-- after: warehouse
, b AS (
  SELECT *, CAST(date_trunc('month', scraped_date) AS DATE) AS month,
    CASE WHEN has_availability THEN (30 - availability_30) * CAST(price AS BIGINT) END AS revenue
  FROM dedup_all WHERE host_id IS NOT NULL)
SELECT host_id, month, count(DISTINCT listing_id) AS listings,
  count(DISTINCT listing_id) FILTER (WHERE has_availability) AS active_listings,
  count(DISTINCT listing_neighbourhood) AS neighbourhoods, CAST(sum(revenue) AS BIGINT) AS revenue
FROM b GROUP BY 1, 2
