-- after: warehouse
SELECT a.lga_code, count(*) AS n, quantile_cont(price, 0.1) AS p10, quantile_cont(price, 0.25) AS p25,
  quantile_cont(price, 0.5) AS p50, quantile_cont(price, 0.75) AS p75, quantile_cont(price, 0.9) AS p90
FROM dedup_all d JOIN area_codes a ON a.lga_name = d.listing_neighbourhood
WHERE d.has_availability AND d.price IS NOT NULL GROUP BY 1
