SELECT lga_code, lga_name, md5(CAST(lga_code AS VARCHAR) || '|2021-10-01 00:00:00') AS scd_id,
  TIMESTAMP '2021-10-01 00:00:00' AS updated_at, TIMESTAMP '2021-10-01 00:00:00' AS valid_from,
  CAST(NULL AS TIMESTAMP) AS valid_to
FROM area_codes
