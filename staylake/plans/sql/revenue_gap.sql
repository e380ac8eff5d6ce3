-- after: warehouse
-- Gap between the mean revenue per active listing-month of the top three and
-- bottom three areas with census demographics.
, ra AS (
  SELECT lga_code, CAST(date_trunc('month', scraped_date) AS DATE) AS month,
    sum(estimated_revenue) AS r, sum(active_listing) AS a
  FROM fact GROUP BY 1, 2),
area AS (
  SELECT lga_code, sum(r) AS r, sum(a) AS a FROM ra
  WHERE lga_code IN (SELECT CAST(replace(lga_code_2016, 'LGA', '') AS BIGINT) FROM census_g01_area
                     WHERE CAST(replace(lga_code_2016, 'LGA', '') AS BIGINT) IN (SELECT lga_code FROM d_lga))
  GROUP BY 1),
rpl AS (
  SELECT lga_code, CASE WHEN a <> 0 THEN sign(r) * ((200 * abs(r) + a) // (2 * a)) END AS rpl_cents FROM area),
top AS (SELECT * FROM rpl ORDER BY rpl_cents DESC NULLS FIRST, lga_code LIMIT 3),
bottom AS (SELECT * FROM rpl ORDER BY rpl_cents ASC NULLS LAST, lga_code LIMIT 3),
s AS (
  SELECT (SELECT sum(rpl_cents) FROM top) AS st, (SELECT count(rpl_cents) FROM top) AS nt,
         (SELECT sum(rpl_cents) FROM bottom) AS sb, (SELECT count(rpl_cents) FROM bottom) AS nb),
q AS (SELECT 100 * (st * nb - sb * nt) AS n, st * nb + sb * nt AS d FROM s WHERE nt > 0 AND nb > 0)
SELECT (SELECT CASE WHEN d > 0 THEN sign(n) * ((200 * abs(n) + d) // (2 * d)) / 100.0
                    WHEN d < 0 THEN -sign(n) * ((200 * abs(n) + abs(d)) // (2 * abs(d))) / 100.0 END FROM q)
  AS diff_revenue_percentage
