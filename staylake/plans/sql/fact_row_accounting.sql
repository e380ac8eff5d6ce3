-- after: warehouse
, places AS (
  SELECT source_file, CASE WHEN listing_id IS NULL OR scraped_date IS NULL THEN 'no_key' ELSE 'keyed' END AS outcome
  FROM listing_scrapes),
latest AS (
  SELECT source_file, CASE WHEN host_id IS NULL THEN 'no_host'
    WHEN listing_neighbourhood IN (SELECT lga_name FROM area_codes) THEN 'in_fact' ELSE 'unknown_area' END AS outcome
  FROM dedup_all)
SELECT source_file, count(*) AS total_rows, count(*) FILTER (outcome = 'no_key') AS no_key,
  count(*) FILTER (outcome = 'keyed') - (SELECT count(*) FROM latest l WHERE l.source_file = p.source_file) AS superseded,
  (SELECT count(*) FROM latest l WHERE l.source_file = p.source_file AND outcome = 'no_host') AS no_host,
  (SELECT count(*) FROM latest l WHERE l.source_file = p.source_file AND outcome IS NOT DISTINCT FROM 'unknown_area') AS unknown_area,
  (SELECT count(*) FROM latest l WHERE l.source_file = p.source_file AND outcome = 'in_fact') AS in_fact
FROM places p GROUP BY source_file
