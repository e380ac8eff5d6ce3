-- after: warehouse
, m AS (
  SELECT a.lga_code, CAST(date_trunc('month', d.scraped_date) AS DATE) AS month, count(d.price) AS active_rows,
    quantile_cont(d.price, 0.5) AS median_price,
    sum(30 - d.availability_30) FILTER (WHERE d.availability_30 BETWEEN 0 AND 30)
      / (30 * count(*) FILTER (WHERE d.availability_30 BETWEEN 0 AND 30)) AS occupancy_rate
  FROM dedup_all d JOIN area_codes a ON a.lga_name = d.listing_neighbourhood
  WHERE d.has_availability GROUP BY 1, 2 HAVING count(d.price) > 0)
SELECT lga_code, month, active_rows, CAST(median_price AS DOUBLE) AS median_price,
  CAST(lag(median_price) OVER w AS DOUBLE) AS previous_median,
  CASE WHEN lag(median_price) OVER w <> 0
    THEN 100.0 * (median_price - lag(median_price) OVER w) / lag(median_price) OVER w END AS change_pct,
  occupancy_rate, occupancy_rate - lag(occupancy_rate) OVER w AS occupancy_change
FROM m WINDOW w AS (PARTITION BY lga_code ORDER BY month)
