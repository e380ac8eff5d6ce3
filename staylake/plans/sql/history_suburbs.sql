-- Suburb map history after one load at the current run: one open version per
-- distinct title-cased (area, suburb) pair.
WITH c AS (
  SELECT DISTINCT
    CASE WHEN lga_name IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(lga_name) + 1),
      lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr(lower(lga_name), i - 1, 1), '[\pL\pN]')
        THEN upper(substr(lower(lga_name), i, 1)) ELSE substr(lower(lga_name), i, 1) END), '') END AS lga_name,
    CASE WHEN suburb_name IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(suburb_name) + 1),
      lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr(lower(suburb_name), i - 1, 1), '[\pL\pN]')
        THEN upper(substr(lower(suburb_name), i, 1)) ELSE substr(lower(suburb_name), i, 1) END), '') END AS suburb_name
  FROM suburb_area_map),
k AS (
  SELECT md5(coalesce(lga_name, '_dbt_utils_surrogate_key_null_') || '-'
    || coalesce(suburb_name, '_dbt_utils_surrogate_key_null_')) AS surrogate_key, lga_name, suburb_name FROM c)
SELECT surrogate_key, lga_name, suburb_name, md5(surrogate_key || '|2021-10-01 00:00:00') AS scd_id,
  TIMESTAMP '2021-10-01 00:00:00' AS updated_at, TIMESTAMP '2021-10-01 00:00:00' AS valid_from,
  CAST(NULL AS TIMESTAMP) AS valid_to
FROM k
