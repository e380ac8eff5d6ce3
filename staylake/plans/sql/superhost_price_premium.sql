-- after: warehouse
, g AS (
  SELECT a.lga_code, d.room_type, avg(price) FILTER (WHERE host_is_superhost) AS superhost_price,
    avg(price) FILTER (WHERE NOT host_is_superhost) AS other_price
  FROM dedup_all d JOIN area_codes a ON a.lga_name = d.listing_neighbourhood
  WHERE d.has_availability AND d.price IS NOT NULL AND d.host_is_superhost IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN other_price <> 0 THEN 100.0 * (superhost_price - other_price) / other_price END AS premium_pct FROM g
