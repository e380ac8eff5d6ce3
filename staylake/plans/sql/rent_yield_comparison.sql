-- after: warehouse
, g AS (
  SELECT a.lga_code, sum(CASE WHEN d.has_availability THEN (30 - d.availability_30) * CAST(d.price AS BIGINT) END)
      / nullif(count(*) FILTER (WHERE d.has_availability), 0) AS revenue_per_active_month
  FROM dedup_all d JOIN area_codes a ON a.lga_name = d.listing_neighbourhood GROUP BY 1),
r AS (SELECT g.*, c.median_rent_weekly * 52.0 / 12 AS monthly_rent FROM g
  LEFT JOIN census_g02_area c ON c.lga_code_2016 = 'LGA' || CAST(g.lga_code AS VARCHAR))
SELECT lga_code, revenue_per_active_month, monthly_rent,
  CASE WHEN monthly_rent <> 0 THEN revenue_per_active_month / monthly_rent END AS ratio
FROM r
