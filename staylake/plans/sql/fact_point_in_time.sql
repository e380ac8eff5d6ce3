-- after: warehouse
, daily AS (
  SELECT host_id, scraped_date, coalesce(nullif(host_name, ''), 'unknown') AS host_name,
    coalesce(nullif(host_neighbourhood, ''), 'null') AS host_neighbourhood, host_since, host_is_superhost
  FROM (SELECT *, row_number() OVER (PARTITION BY host_id, scraped_date ORDER BY loaded_at DESC NULLS LAST,
      host_name DESC NULLS LAST, host_neighbourhood DESC NULLS LAST, host_since DESC NULLS LAST,
      host_is_superhost DESC NULLS LAST) AS rn
    FROM listing_scrapes WHERE host_id IS NOT NULL AND scraped_date IS NOT NULL) WHERE rn = 1),
ch AS (
  SELECT *, CASE WHEN lag(scraped_date) OVER w IS NULL OR host_name IS DISTINCT FROM lag(host_name) OVER w
      OR host_neighbourhood IS DISTINCT FROM lag(host_neighbourhood) OVER w
      OR host_since IS DISTINCT FROM lag(host_since) OVER w
      OR host_is_superhost IS DISTINCT FROM lag(host_is_superhost) OVER w THEN 1 ELSE 0 END AS starts
  FROM daily WINDOW w AS (PARTITION BY host_id ORDER BY scraped_date)),
v AS (
  SELECT host_id, host_name, host_is_superhost, scraped_date AS valid_from,
    lead(scraped_date) OVER (PARTITION BY host_id ORDER BY scraped_date) AS valid_to
  FROM ch WHERE starts = 1)
SELECT d.listing_id, d.scraped_date, d.host_id, v.host_name, v.host_is_superhost, a.lga_code, d.price,
  CASE WHEN d.has_availability THEN 1 ELSE 0 END AS active_listing,
  CASE WHEN d.has_availability THEN 30 - d.availability_30 END AS number_of_stays,
  CAST(CASE WHEN d.has_availability THEN (30 - d.availability_30) * CAST(d.price AS BIGINT) END AS BIGINT)
    AS estimated_revenue
FROM dedup_all d JOIN v ON v.host_id = d.host_id AND v.valid_from <= d.scraped_date
  AND (v.valid_to IS NULL OR d.scraped_date < v.valid_to)
LEFT JOIN area_codes a ON a.lga_name = d.listing_neighbourhood
WHERE d.host_id IS NOT NULL
