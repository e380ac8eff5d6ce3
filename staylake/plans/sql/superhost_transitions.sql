WITH m AS (
  SELECT host_id, CAST(date_trunc('month', scraped_date) AS DATE) AS month,
    arg_max_null(host_is_superhost, (scraped_date, loaded_at, host_is_superhost)) AS status
  FROM listing_scrapes WHERE host_id IS NOT NULL AND scraped_date IS NOT NULL AND host_is_superhost IS NOT NULL
  GROUP BY 1, 2),
l AS (SELECT *, lag(month) OVER w AS previous_month, lag(status) OVER w AS prev FROM m
  WINDOW w AS (PARTITION BY host_id ORDER BY month))
SELECT host_id, month, previous_month, status AS gained FROM l WHERE prev IS NOT NULL AND status <> prev
