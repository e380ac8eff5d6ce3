-- after: warehouse
-- Demographics of the three best and three worst revenue areas.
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
  SELECT lga_code, CASE WHEN a <> 0 THEN sign(r) * ((200 * abs(r) + a) // (2 * a)) / 100.0 END AS rpl FROM area),
sets AS (
  SELECT 'top' AS grp, * FROM (SELECT * FROM rpl ORDER BY rpl DESC NULLS FIRST, lga_code LIMIT 3)
  UNION ALL
  SELECT 'bottom' AS grp, * FROM (SELECT * FROM rpl ORDER BY rpl ASC NULLS LAST, lga_code LIMIT 3))
SELECT s.grp, s.lga_code, s.rpl AS revenue_per_active_listing, d.tot_p_p AS total_population,
  d.age_0_4_yr_p, d.age_5_14_yr_p, d.age_15_19_yr_p, d.age_20_24_yr_p, d.age_25_34_yr_p, d.age_35_44_yr_p,
  d.age_45_54_yr_p, d.age_55_64_yr_p, d.age_65_74_yr_p, d.age_75_84_yr_p, d.age_85ov_p, e.average_household_size
FROM sets s
LEFT JOIN census_g01_area d ON d.lga_code_2016 = 'LGA' || CAST(s.lga_code AS VARCHAR)
LEFT JOIN census_g02_area e ON e.lga_code_2016 = 'LGA' || CAST(s.lga_code AS VARCHAR)
