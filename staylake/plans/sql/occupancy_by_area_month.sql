-- after: warehouse
, b AS (
  SELECT d.*, a.lga_code, CAST(date_trunc('month', d.scraped_date) AS DATE) AS month,
    coalesce(d.has_availability, FALSE) AS active
  FROM dedup_all d JOIN area_codes a ON a.lga_name = d.listing_neighbourhood)
SELECT lga_code, month, count(*) AS listings, count(*) FILTER (WHERE active) AS active,
  CAST(sum(30 - availability_30) FILTER (WHERE active AND availability_30 BETWEEN 0 AND 30) AS BIGINT) AS booked_nights,
  sum(30 - availability_30) FILTER (WHERE active AND availability_30 BETWEEN 0 AND 30)
    / (30.0 * nullif(count(*) FILTER (WHERE active AND availability_30 BETWEEN 0 AND 30), 0)) AS occupancy_rate,
  avg(price) FILTER (WHERE active) AS average_price
FROM b GROUP BY 1, 2
