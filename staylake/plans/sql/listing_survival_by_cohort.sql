-- after: warehouse
, m AS (SELECT DISTINCT listing_id, CAST(date_trunc('month', scraped_date) AS DATE) AS month FROM dedup_all),
f AS (
  SELECT listing_id, CAST(date_trunc('month', min(scraped_date)) AS DATE) AS cohort_month,
    arg_min_null(room_type, scraped_date) AS room_type
  FROM dedup_all GROUP BY 1),
s AS (SELECT cohort_month, room_type, count(*) AS cohort_listings FROM f GROUP BY 1, 2),
months AS (
  SELECT *, unnest(range(date_diff('month', cohort_month, (SELECT max(month) FROM m)) + 1)) AS months_after FROM s),
c AS (
  SELECT f.cohort_month, f.room_type, date_diff('month', f.cohort_month, m.month) AS months_after, count(*) AS present
  FROM m JOIN f USING (listing_id) GROUP BY 1, 2, 3)
SELECT s.cohort_month, s.room_type, CAST(s.months_after AS INTEGER) AS months_after, s.cohort_listings,
  coalesce(c.present, 0) AS present, coalesce(c.present, 0) / s.cohort_listings AS survival_rate
FROM months s LEFT JOIN c ON c.cohort_month = s.cohort_month AND c.room_type IS NOT DISTINCT FROM s.room_type
  AND c.months_after = s.months_after
