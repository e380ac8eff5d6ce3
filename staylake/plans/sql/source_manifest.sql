SELECT file_path, CASE WHEN contains(file_path, '/') THEN regexp_extract(file_path, '^(.*)/[^/]*$', 1) END AS folder,
  CASE WHEN regexp_extract(file_path, '(^|/)([0-9]{4}-[0-9]{2})(/|$)', 2) <> ''
    THEN try_strptime(regexp_extract(file_path, '(^|/)([0-9]{4}-[0-9]{2})(/|$)', 2) || '-01', '%Y-%m-%d')::DATE END
    AS file_month,
  min(arrived_at) AS arrived_at, count(*) AS record_count, sum(octet_length(encode(record)) + 1) AS bytes
FROM listing_extract_records GROUP BY 1
