SELECT CAST(date_trunc('month', scraped_date) AS DATE) AS month, count(*) AS rows,
  count(*) FILTER (WHERE CAST(loaded_at AS DATE) - scraped_date > 7) AS late_rows,
  CAST(max(CAST(loaded_at AS DATE) - scraped_date) AS INTEGER) AS max_lag_days, max(loaded_at) AS last_loaded_at
FROM listing_scrapes WHERE scraped_date IS NOT NULL GROUP BY 1
