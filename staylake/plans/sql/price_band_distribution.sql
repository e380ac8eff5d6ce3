-- after: warehouse
SELECT CAST(date_trunc('month', scraped_date) AS DATE) AS month,
  CASE WHEN price IS NULL THEN 'unknown' WHEN price <= 99 THEN '0-99' WHEN price <= 199 THEN '100-199'
       WHEN price <= 299 THEN '200-299' WHEN price <= 499 THEN '300-499' WHEN price <= 999 THEN '500-999'
       ELSE '1000+' END AS band, count(*) AS listings
FROM dedup_all WHERE has_availability GROUP BY 1, 2
