-- after: warehouse
, c AS (
  SELECT listing_id, CAST(date_trunc('month', scraped_date) AS DATE) AS month, has_availability,
    CASE WHEN row_number() OVER w = 1 THEN 0 WHEN host_id IS DISTINCT FROM lag(host_id) OVER w THEN 1 ELSE 0 END AS hc
  FROM dedup_all WINDOW w AS (PARTITION BY listing_id ORDER BY scraped_date))
SELECT listing_id, min(month) AS first_month, max(month) AS last_month,
  CAST(count(DISTINCT month) AS INTEGER) AS months_present,
  CAST(count(DISTINCT month) FILTER (WHERE has_availability) AS INTEGER) AS months_active,
  CAST(date_diff('month', min(month), max(month)) + 1 - count(DISTINCT month) AS INTEGER) AS gap_months,
  CAST(sum(hc) AS INTEGER) AS host_changes
FROM c GROUP BY 1
