WITH versions AS (
  SELECT *, regexp_matches(source_file, '_(late|restated)\.csv$') IS TRUE AS gone,
    row_number() OVER (PARTITION BY listing_id, scraped_date ORDER BY
      loaded_at DESC NULLS LAST, scrape_id DESC NULLS LAST, source_file DESC NULLS LAST,
      host_id DESC NULLS LAST, host_name DESC NULLS LAST, host_since DESC NULLS LAST,
      host_is_superhost DESC NULLS LAST, host_neighbourhood DESC NULLS LAST,
      listing_neighbourhood DESC NULLS LAST, property_type DESC NULLS LAST, room_type DESC NULLS LAST,
      accommodates DESC NULLS LAST, price DESC NULLS LAST) AS age
  FROM listing_scrapes WHERE listing_id IS NOT NULL AND scraped_date IS NOT NULL),
remaining AS (
  SELECT * FROM versions WHERE NOT gone
  QUALIFY row_number() OVER (PARTITION BY listing_id, scraped_date ORDER BY age) = 1)
SELECT b.listing_id, b.scraped_date, b.source_file AS withdrawn_file,
  CASE WHEN a.listing_id IS NULL THEN 'removed' ELSE 'restored' END AS outcome,
  b.price AS price_before, a.price AS price_after, a.source_file AS restored_file
FROM versions b LEFT JOIN remaining a ON a.listing_id = b.listing_id AND a.scraped_date = b.scraped_date
WHERE b.age = 1 AND b.gone
