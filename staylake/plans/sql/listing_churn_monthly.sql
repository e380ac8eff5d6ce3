-- after: warehouse
, lm AS (
  SELECT listing_id, CAST(date_trunc('month', scraped_date) AS DATE) AS month,
    arg_max_null(listing_neighbourhood, scraped_date) AS nb
  FROM dedup_all GROUP BY 1, 2),
months AS (SELECT DISTINCT CAST(date_trunc('month', scraped_date) AS DATE) AS month FROM dedup_all),
f AS (SELECT listing_id, min(month) AS first_month FROM lm GROUP BY 1),
pres AS (
  SELECT lm.nb, lm.month, 1 AS present, CASE WHEN lm.month = f.first_month THEN 1 ELSE 0 END AS new,
    CASE WHEN lm.month <> f.first_month AND NOT EXISTS (SELECT 1 FROM lm p WHERE p.listing_id = lm.listing_id
      AND p.month = lm.month - INTERVAL 1 MONTH) THEN 1 ELSE 0 END AS "returning", 0 AS departed
  FROM lm JOIN f USING (listing_id)),
dep AS (
  SELECT lm.nb, CAST(lm.month + INTERVAL 1 MONTH AS DATE) AS month, 0, 0, 0, 1
  FROM lm WHERE CAST(lm.month + INTERVAL 1 MONTH AS DATE) IN (SELECT month FROM months)
    AND NOT EXISTS (SELECT 1 FROM lm n WHERE n.listing_id = lm.listing_id AND n.month = lm.month + INTERVAL 1 MONTH))
SELECT nb AS listing_neighbourhood, month, CAST(sum(present) AS BIGINT) AS present, CAST(sum(new) AS BIGINT) AS new,
  CAST(sum("returning") AS BIGINT) AS "returning", CAST(sum(departed) AS BIGINT) AS departed
FROM (SELECT * FROM pres UNION ALL SELECT * FROM dep) GROUP BY 1, 2
