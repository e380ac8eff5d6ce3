-- after: warehouse
-- Listing types with most stays in the five neighbourhoods with the most revenue per active listing-month.
, nb AS (
  SELECT listing_neighbourhood,
    CASE WHEN sum(active_listing) <> 0 THEN sum(estimated_revenue) // sum(active_listing) END AS revenue_per_listing
  FROM fact GROUP BY 1),
top AS (SELECT * FROM nb ORDER BY revenue_per_listing DESC NULLS FIRST, listing_neighbourhood LIMIT 5),
c AS (
  SELECT f.listing_neighbourhood, f.property_type, f.room_type, f.accommodates,
    CAST(sum(f.number_of_stays) AS BIGINT) AS no_of_stay, any_value(t.revenue_per_listing) AS revenue_per_listing
  FROM fact f JOIN top t USING (listing_neighbourhood) GROUP BY 1, 2, 3, 4),
r AS (SELECT *, rank() OVER (PARTITION BY listing_neighbourhood ORDER BY no_of_stay DESC NULLS FIRST) AS rk FROM c)
SELECT listing_neighbourhood, property_type, room_type, accommodates, no_of_stay, revenue_per_listing
FROM r WHERE rk = 1
