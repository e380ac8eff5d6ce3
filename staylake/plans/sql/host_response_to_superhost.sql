-- after: warehouse
, sm AS (
  SELECT host_id, CAST(date_trunc('month', scraped_date) AS DATE) AS month,
    arg_max_null(host_is_superhost, (scraped_date, loaded_at, host_is_superhost)) AS status
  FROM listing_scrapes WHERE host_id IS NOT NULL AND scraped_date IS NOT NULL AND host_is_superhost IS NOT NULL
  GROUP BY 1, 2),
g AS (
  SELECT host_id, month AS gained_month FROM (
    SELECT *, lag(status) OVER (PARTITION BY host_id ORDER BY month) AS prev FROM sm)
  WHERE prev IS NOT NULL AND status AND NOT prev),
b AS (
  SELECT host_id, CAST(date_trunc('month', scraped_date) AS DATE) AS month, price, availability_30
  FROM dedup_all WHERE host_id IS NOT NULL AND has_availability AND price IS NOT NULL)
SELECT g.host_id, g.gained_month,
  CAST(avg(b.price) FILTER (WHERE b.month < g.gained_month) AS DOUBLE) AS price_before,
  CAST(avg(b.price) FILTER (WHERE b.month >= g.gained_month) AS DOUBLE) AS price_after,
  CAST(avg(b.availability_30) FILTER (WHERE b.month < g.gained_month) AS DOUBLE) AS availability_before,
  CAST(avg(b.availability_30) FILTER (WHERE b.month >= g.gained_month) AS DOUBLE) AS availability_after,
  CASE WHEN avg(b.price) FILTER (WHERE b.month < g.gained_month) <> 0 THEN
    100.0 * (avg(b.price) FILTER (WHERE b.month >= g.gained_month) - avg(b.price) FILTER (WHERE b.month < g.gained_month))
    / avg(b.price) FILTER (WHERE b.month < g.gained_month) END AS price_change_pct
FROM g LEFT JOIN b ON b.host_id = g.host_id AND b.month >= g.gained_month - INTERVAL 3 MONTH
  AND b.month < g.gained_month + INTERVAL 3 MONTH
GROUP BY 1, 2
