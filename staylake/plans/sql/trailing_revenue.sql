-- after: warehouse
-- Revenue per area over the twelve months ending with the latest month in the fact.
, m AS (SELECT *, CAST(date_trunc('month', scraped_date) AS DATE) AS month FROM fact),
l AS (SELECT max(month) AS latest FROM m),
a AS (
  SELECT lga_code, CAST(sum(estimated_revenue) AS BIGINT) AS revenue_12m, CAST(sum(active_listing) AS BIGINT) AS active_months
  FROM m, l WHERE month > latest - INTERVAL 12 MONTH AND month <= latest GROUP BY 1)
SELECT lga_code, revenue_12m, active_months,
  CASE WHEN active_months <> 0 THEN sign(revenue_12m) * ((200 * abs(revenue_12m) + active_months) // (2 * active_months)) / 100.0 END
  AS revenue_per_active_listing
FROM a
