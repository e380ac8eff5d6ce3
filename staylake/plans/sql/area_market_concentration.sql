-- after: warehouse
, h AS (
  SELECT DISTINCT a.lga_code, CAST(date_trunc('month', d.scraped_date) AS DATE) AS month, d.host_id, d.listing_id
  FROM dedup_all d JOIN area_codes a ON a.lga_name = d.listing_neighbourhood
  WHERE d.has_availability AND d.host_id IS NOT NULL),
several AS (SELECT month, host_id FROM h GROUP BY 1, 2 HAVING count(DISTINCT listing_id) > 1),
s AS (
  SELECT lga_code, month, host_id, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY lga_code, month) AS share
  FROM h GROUP BY 1, 2, 3)
SELECT s.lga_code, s.month, sum(s.n) AS holdings, count(*) AS hosts, max(s.share) AS top_host_share,
  sum(s.share * s.share) AS concentration_index,
  coalesce(sum(s.share) FILTER (WHERE v.host_id IS NOT NULL), 0) AS multi_listing_share
FROM s LEFT JOIN several v ON v.month = s.month AND v.host_id = s.host_id GROUP BY 1, 2
