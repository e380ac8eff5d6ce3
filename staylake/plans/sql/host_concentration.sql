-- after: warehouse
SELECT host_id, count(DISTINCT listing_neighbourhood) + max(CASE WHEN listing_neighbourhood IS NULL THEN 1 ELSE 0 END)
    AS count_lga,
  CASE WHEN count(DISTINCT listing_neighbourhood) + max(CASE WHEN listing_neighbourhood IS NULL THEN 1 ELSE 0 END) = 1
    THEN 'Concentrated in one LGA' ELSE 'Distributed across multiple LGAs' END AS lga_distribution
FROM d_listing GROUP BY host_id
