-- after: warehouse
-- Row counts of every table a single load at the current run writes, from the
-- de-duplicated listing rows.
, sub AS (SELECT DISTINCT * FROM (SELECT
  CASE WHEN lga_name IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(lga_name) + 1),
    lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr(lower(lga_name), i - 1, 1), '[\pL\pN]')
      THEN upper(substr(lower(lga_name), i, 1)) ELSE substr(lower(lga_name), i, 1) END), '') END AS lga_name,
  CASE WHEN suburb_name IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(suburb_name) + 1),
    lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr(lower(suburb_name), i - 1, 1), '[\pL\pN]')
      THEN upper(substr(lower(suburb_name), i, 1)) ELSE substr(lower(suburb_name), i, 1) END), '') END AS suburb_name
  FROM suburb_area_map)),
h AS (SELECT DISTINCT host_id FROM dedup_all WHERE host_id IS NOT NULL),
f AS (
  SELECT count(*) AS n FROM dedup_all d WHERE d.host_id IN (SELECT host_id FROM h)
    AND d.listing_neighbourhood IN (SELECT lga_name FROM area_codes)),
g01 AS (SELECT count(*) AS n FROM census_g01_area WHERE CAST(replace(lga_code_2016, 'LGA', '') AS BIGINT)
  IN (SELECT lga_code FROM area_codes)),
g02 AS (SELECT count(*) AS n FROM census_g02_area WHERE CAST(replace(lga_code_2016, 'LGA', '') AS BIGINT)
  IN (SELECT lga_code FROM area_codes))
SELECT * FROM (VALUES
  ('clean_listings', (SELECT count(*) FROM dedup_all)),
  ('clean_hosts', (SELECT count(*) FROM h)),
  ('clean_reviews', (SELECT count(*) FROM dedup_all)),
  ('clean_census_demographics', (SELECT count(*) FROM census_g01_area)),
  ('clean_census_economics', (SELECT count(*) FROM census_g02_area)),
  ('clean_lga', (SELECT count(*) FROM area_codes)),
  ('clean_suburbs', (SELECT count(*) FROM suburb_area_map)),
  ('history_hosts', (SELECT count(*) FROM h)),
  ('history_listings', (SELECT count(*) FROM dedup_all)),
  ('history_lga', (SELECT count(*) FROM area_codes)),
  ('history_suburbs', (SELECT count(*) FROM sub)),
  ('dim_host', (SELECT count(*) FROM h)),
  ('dim_listing', (SELECT count(*) FROM dedup_all)),
  ('dim_lga', (SELECT count(*) FROM area_codes)),
  ('dim_suburb', (SELECT count(*) FROM sub)),
  ('fact_listing', (SELECT n FROM f)),
  ('census_demographics', (SELECT n FROM g01)),
  ('census_economics', (SELECT n FROM g02))
) t(table_name, row_count)
