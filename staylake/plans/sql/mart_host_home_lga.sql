-- after: warehouse
-- Monthly hosts and revenue by the area of the host's own suburb.
, sub AS (
  SELECT lower(trim(suburb_key)) AS suburb_key, min(area_key) AS area_key FROM (
    SELECT suburb_name AS suburb_key, lower(lga_name) AS area_key FROM suburb_area_map WHERE suburb_name IS NOT NULL)
  GROUP BY 1),
home AS (
  SELECT s.suburb_key, a.lga_code AS home_lga FROM sub s JOIN (SELECT DISTINCT lower(lga_name) AS k, lga_code FROM d_lga) a
    ON a.k = s.area_key),
agg AS (
  SELECT h.home_lga, CAST(date_trunc('month', f.scraped_date) AS DATE) AS month,
    count(DISTINCT f.host_id) AS hosts, CAST(sum(f.estimated_revenue) AS BIGINT) AS estimated_revenue
  FROM fact f JOIN home h ON lower(trim(f.host_neighbourhood)) = h.suburb_key
  GROUP BY 1, 2)
SELECT home_lga, month, hosts, estimated_revenue,
  sign(estimated_revenue) * ((200 * abs(estimated_revenue) + hosts) // (2 * hosts)) / 100.0 AS revenue_per_host
FROM agg
