-- after: warehouse
, h AS (
  SELECT host_id, CAST(sum(CASE WHEN has_availability THEN (30 - availability_30) * CAST(price AS BIGINT) END) AS BIGINT)
    AS revenue, count(DISTINCT listing_id) AS listings
  FROM dedup_all WHERE host_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, host_id) AS INTEGER) AS position, host_id, revenue, listings
FROM h WHERE revenue IS NOT NULL ORDER BY revenue DESC, host_id LIMIT 10
