-- after: warehouse
-- Correlation of revenue per active listing-month with a census age estimate,
-- from a count and five sums (the age estimate in tenths of a year).
, x AS (
  SELECT listing_neighbourhood, lga_sk, lga_code,
    CASE WHEN sum(active_listing) <> 0 THEN sum(estimated_revenue) // sum(active_listing) END AS x
  FROM fact GROUP BY 1, 2, 3),
y AS (
  SELECT CAST(replace(lga_code_2016, 'LGA', '') AS BIGINT) AS lga_code,
    CASE WHEN tot_p_p <> 0 THEN
      (2 * (25 * age_0_4_yr_p + 100 * age_5_14_yr_p + 170 * age_15_19_yr_p + 220 * age_20_24_yr_p
        + 295 * age_25_34_yr_p + 395 * age_35_44_yr_p + 495 * age_45_54_yr_p + 595 * age_55_64_yr_p
        + 695 * age_65_74_yr_p + 795 * age_75_84_yr_p + 900 * age_85ov_p) + tot_p_p) // (2 * tot_p_p) END AS y10
  FROM census_g01_area),
j AS (SELECT x.x, y.y10 FROM x JOIN d_lga g ON g.lga_sk = x.lga_sk JOIN y ON y.lga_code = g.lga_code),
s AS (
  SELECT CAST(count(*) AS HUGEINT) AS n, CAST(sum(x) AS HUGEINT) AS sx, CAST(sum(y10) AS HUGEINT) AS sy,
    CAST(sum(x * y10) AS HUGEINT) AS sxy, CAST(sum(x * x) AS HUGEINT) AS sxx, CAST(sum(y10 * y10) AS HUGEINT) AS syy
  FROM j)
SELECT CASE WHEN n * sxx - sx * sx > 0 AND n * syy - sy * sy > 0 THEN
  round(CAST(n * sxy - sx * sy AS DOUBLE) / (sqrt(CAST(n * sxx - sx * sx AS DOUBLE)) * sqrt(CAST(n * syy - sy * sy AS DOUBLE))), 2)
  END AS correlation_coefficient
FROM s
