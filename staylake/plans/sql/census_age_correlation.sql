-- after: warehouse
-- Correlation of revenue per active listing-month with census median age over complete pairs.
, x AS (
  SELECT listing_neighbourhood, lga_sk,
    CASE WHEN sum(active_listing) <> 0 THEN sum(estimated_revenue) // sum(active_listing) END AS x
  FROM fact GROUP BY 1, 2),
j AS (
  SELECT x.x, e.median_age_persons AS y FROM x JOIN d_lga g ON g.lga_sk = x.lga_sk
  JOIN census_g02_area e ON e.lga_code_2016 = 'LGA' || CAST(g.lga_code AS VARCHAR)
  WHERE x.x IS NOT NULL AND e.median_age_persons IS NOT NULL)
SELECT CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN round(corr(x, y), 2) END
  AS correlation_coefficient, count(*) AS n_pairs
FROM j
