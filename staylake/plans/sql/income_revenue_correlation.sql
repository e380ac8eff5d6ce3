-- after: warehouse
, g AS (
  SELECT a.lga_code, sum(CASE WHEN d.has_availability THEN (30 - d.availability_30) * CAST(d.price AS BIGINT) END)
      / nullif(count(*) FILTER (WHERE d.has_availability), 0) AS x
  FROM dedup_all d JOIN area_codes a ON a.lga_name = d.listing_neighbourhood GROUP BY 1),
p AS (SELECT g.x, CAST(c.median_tot_hhd_inc_weekly AS DOUBLE) AS y FROM g
  JOIN census_g02_area c ON c.lga_code_2016 = 'LGA' || CAST(g.lga_code AS VARCHAR)
  WHERE g.x IS NOT NULL AND c.median_tot_hhd_inc_weekly IS NOT NULL)
SELECT count(*) AS n_areas,
  CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM p
