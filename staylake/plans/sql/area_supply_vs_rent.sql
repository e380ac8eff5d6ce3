-- after: warehouse
SELECT a.lga_code, CAST(date_trunc('month', d.scraped_date) AS DATE) AS month,
  count(DISTINCT d.listing_id) FILTER (WHERE d.has_availability) AS active_listings,
  any_value(t.rented_total) AS rented_dwellings,
  1000 * count(DISTINCT d.listing_id) FILTER (WHERE d.has_availability) / nullif(any_value(t.rented_total), 0)
    AS active_per_1000_rented
FROM dedup_all d JOIN area_codes a ON a.lga_name = d.listing_neighbourhood
LEFT JOIN census_tenure_area t ON t.lga_code_2016 = 'LGA' || a.lga_code
GROUP BY 1, 2
