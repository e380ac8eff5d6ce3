-- after: warehouse
-- Share of single-area hosts covering the area's annual median mortgage, for the area with most such hosts.
, single AS (
  SELECT host_id, min(listing_neighbourhood) AS nb FROM d_listing WHERE host_id IS NOT NULL
  GROUP BY host_id HAVING count(DISTINCT listing_neighbourhood) = 1),
rev AS (SELECT host_id, sum(estimated_revenue) AS tot FROM fact GROUP BY 1),
rows_ AS (
  SELECT s.host_id, g.lga_name, coalesce(r.tot >= 12 * e.median_mortgage_repay_monthly, FALSE) AS covers
  FROM single s LEFT JOIN rev r USING (host_id)
  JOIN d_lga g ON g.lga_name = s.nb
  JOIN census_g02_area e ON e.lga_code_2016 = 'LGA' || CAST(g.lga_code AS VARCHAR)),
a AS (
  SELECT lga_name, count(DISTINCT host_id) AS cnt_hosts, count(DISTINCT host_id) FILTER (WHERE covers) AS c
  FROM rows_ GROUP BY 1)
SELECT lga_name, cnt_hosts, sign(100 * c) * ((200 * abs(100 * c) + cnt_hosts) // (2 * cnt_hosts)) / 100.0
  AS percent_convering
FROM a ORDER BY cnt_hosts DESC, lga_name LIMIT 1
