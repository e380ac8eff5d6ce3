-- after: warehouse
, m AS (
  SELECT *, CAST(date_trunc('month', scraped_date) AS DATE) AS month,
    CASE WHEN room_type = 'Entire home/apt' AND has_availability AND availability_30 BETWEEN 0 AND 30
      THEN 30 - availability_30 ELSE 0 END AS booked
  FROM dedup_all
  QUALIFY row_number() OVER (PARTITION BY listing_id, date_trunc('month', scraped_date) ORDER BY scraped_date DESC) = 1),
t AS (
  SELECT m.listing_id, m.month, m.host_id, m.listing_neighbourhood, sum(p.booked) AS nights
  FROM m JOIN m p ON p.listing_id = m.listing_id AND p.month <= m.month AND p.month > m.month - INTERVAL 12 MONTH
  GROUP BY ALL HAVING sum(p.booked) > 180)
SELECT listing_id, month AS first_month_over, nights, max(nights) OVER (PARTITION BY listing_id) AS peak_nights,
  host_id, listing_neighbourhood
FROM t QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY month) = 1
