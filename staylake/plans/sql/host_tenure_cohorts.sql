-- after: warehouse
, b AS (
  SELECT *, CASE WHEN has_availability THEN (30 - availability_30) * CAST(price AS BIGINT) END AS revenue
  FROM dedup_all WHERE host_id IS NOT NULL),
h AS (
  SELECT host_id, CAST(year(host_since) AS INTEGER) AS cohort_year, coalesce(host_is_superhost, FALSE) AS sh
  FROM (SELECT *, row_number() OVER (PARTITION BY host_id ORDER BY scraped_date DESC, loaded_at DESC,
      host_since DESC NULLS LAST, host_is_superhost DESC NULLS LAST) AS rn FROM b)
  WHERE rn = 1)
SELECT h.cohort_year, count(DISTINCT h.host_id) AS hosts, count(DISTINCT b.listing_id) AS listings,
  count(DISTINCT h.host_id) FILTER (WHERE h.sh) / count(DISTINCT h.host_id) AS superhost_share,
  sum(b.revenue) / nullif(count(*) FILTER (WHERE b.has_availability), 0) AS revenue_per_active_month
FROM b JOIN h USING (host_id) GROUP BY 1
