-- after: warehouse
-- Areas ranked by the share of one-listing hosts covering twelve months of median mortgage.
, single AS (
  SELECT host_id, arg_max_null(listing_neighbourhood, (scraped_date, valid_from)) AS nb FROM d_listing
  WHERE host_id IS NOT NULL GROUP BY host_id HAVING count(DISTINCT listing_id) = 1),
rev AS (SELECT host_id, sum(estimated_revenue) AS tot FROM fact GROUP BY 1),
rows_ AS (
  SELECT s.host_id, g.lga_name, coalesce(r.tot >= 12 * e.median_mortgage_repay_monthly, FALSE) AS covers
  FROM single s LEFT JOIN rev r USING (host_id)
  JOIN d_lga g ON g.lga_name = s.nb
  JOIN census_g02_area e ON e.lga_code_2016 = 'LGA' || CAST(g.lga_code AS VARCHAR)),
a AS (
  SELECT lga_name, count(DISTINCT host_id) AS cnt_hosts, count(DISTINCT host_id) FILTER (WHERE covers) AS covering_hosts
  FROM rows_ GROUP BY 1),
p AS (SELECT *, sign(100 * covering_hosts) * ((200 * abs(100 * covering_hosts) + cnt_hosts) // (2 * cnt_hosts)) / 100.0
  AS percent_covering FROM a)
SELECT lga_name, cnt_hosts, covering_hosts, percent_covering,
  CAST(row_number() OVER (ORDER BY percent_covering DESC, cnt_hosts DESC, lga_name) AS INTEGER) AS position
FROM p
