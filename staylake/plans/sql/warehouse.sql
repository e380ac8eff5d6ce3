-- The warehouse state after two runs (1 Nov 2020 on rows loaded by then,
-- 1 Oct 2021 on all rows), stated directly in SQL over the raw tables:
-- de-duplicated listings, host and listing history, dimensions and the fact.
-- Query files that use it continue this WITH list.
WITH
dedup_all AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *,
      row_number() OVER (PARTITION BY listing_id, scraped_date ORDER BY
        loaded_at DESC NULLS LAST, scrape_id DESC NULLS LAST, source_file DESC NULLS LAST,
        host_id DESC NULLS LAST, host_name DESC NULLS LAST, host_since DESC NULLS LAST,
        host_is_superhost DESC NULLS LAST, host_neighbourhood DESC NULLS LAST,
        listing_neighbourhood DESC NULLS LAST, property_type DESC NULLS LAST, room_type DESC NULLS LAST,
        accommodates DESC NULLS LAST, price DESC NULLS LAST, has_availability DESC NULLS LAST,
        availability_30 DESC NULLS LAST, number_of_reviews DESC NULLS LAST,
        review_scores_rating DESC NULLS LAST, review_scores_accuracy DESC NULLS LAST,
        review_scores_cleanliness DESC NULLS LAST, review_scores_checkin DESC NULLS LAST,
        review_scores_communication DESC NULLS LAST, review_scores_value DESC NULLS LAST) AS rn,
      count(*) OVER (PARTITION BY listing_id, scraped_date) AS versions
    FROM listing_scrapes
    WHERE listing_id IS NOT NULL AND scraped_date IS NOT NULL)
  WHERE rn = 1),
dedup_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *,
      row_number() OVER (PARTITION BY listing_id, scraped_date ORDER BY
        loaded_at DESC NULLS LAST, scrape_id DESC NULLS LAST, source_file DESC NULLS LAST,
        host_id DESC NULLS LAST, host_name DESC NULLS LAST, host_since DESC NULLS LAST,
        host_is_superhost DESC NULLS LAST, host_neighbourhood DESC NULLS LAST,
        listing_neighbourhood DESC NULLS LAST, property_type DESC NULLS LAST, room_type DESC NULLS LAST,
        accommodates DESC NULLS LAST, price DESC NULLS LAST, has_availability DESC NULLS LAST,
        availability_30 DESC NULLS LAST, number_of_reviews DESC NULLS LAST,
        review_scores_rating DESC NULLS LAST, review_scores_accuracy DESC NULLS LAST,
        review_scores_cleanliness DESC NULLS LAST, review_scores_checkin DESC NULLS LAST,
        review_scores_communication DESC NULLS LAST, review_scores_value DESC NULLS LAST) AS rn
    FROM listing_scrapes
    WHERE listing_id IS NOT NULL AND scraped_date IS NOT NULL
      AND loaded_at < TIMESTAMP '2020-11-01 00:00:00')
  WHERE rn = 1),
hosts_all AS (
  SELECT host_id, coalesce(nullif(host_name, ''), 'unknown') AS host_name,
    coalesce(nullif(host_neighbourhood, ''), 'null') AS host_neighbourhood, host_since, host_is_superhost
  FROM (
    SELECT *, row_number() OVER (PARTITION BY host_id ORDER BY (scraped_date IS NULL) DESC,
      scraped_date DESC NULLS LAST, host_name DESC NULLS LAST, host_neighbourhood DESC NULLS LAST,
      host_since DESC NULLS LAST, host_is_superhost DESC NULLS LAST) AS rn
    FROM listing_scrapes WHERE host_id IS NOT NULL)
  WHERE rn = 1),
hosts_first AS (
  SELECT host_id, coalesce(nullif(host_name, ''), 'unknown') AS host_name,
    coalesce(nullif(host_neighbourhood, ''), 'null') AS host_neighbourhood, host_since, host_is_superhost
  FROM (
    SELECT *, row_number() OVER (PARTITION BY host_id ORDER BY (scraped_date IS NULL) DESC,
      scraped_date DESC NULLS LAST, host_name DESC NULLS LAST, host_neighbourhood DESC NULLS LAST,
      host_since DESC NULLS LAST, host_is_superhost DESC NULLS LAST) AS rn
    FROM listing_scrapes WHERE host_id IS NOT NULL AND loaded_at < TIMESTAMP '2020-11-01 00:00:00')
  WHERE rn = 1),
hist_hosts_raw AS (
  SELECT f.*, TIMESTAMP '2020-11-01 00:00:00' AS updated_at, TIMESTAMP '2020-11-01 00:00:00' AS valid_from,
    CASE WHEN a.host_id IS NOT NULL AND NOT (
      f.host_name IS NOT DISTINCT FROM a.host_name AND f.host_neighbourhood IS NOT DISTINCT FROM a.host_neighbourhood
      AND f.host_since IS NOT DISTINCT FROM a.host_since AND f.host_is_superhost IS NOT DISTINCT FROM a.host_is_superhost)
    THEN TIMESTAMP '2021-10-01 00:00:00' END AS valid_to
  FROM hosts_first f LEFT JOIN hosts_all a ON f.host_id = a.host_id
  UNION ALL
  SELECT a.*, TIMESTAMP '2021-10-01 00:00:00', TIMESTAMP '2021-10-01 00:00:00', CAST(NULL AS TIMESTAMP)
  FROM hosts_all a LEFT JOIN hosts_first f ON f.host_id = a.host_id
  WHERE f.host_id IS NULL OR NOT (
      f.host_name IS NOT DISTINCT FROM a.host_name AND f.host_neighbourhood IS NOT DISTINCT FROM a.host_neighbourhood
      AND f.host_since IS NOT DISTINCT FROM a.host_since AND f.host_is_superhost IS NOT DISTINCT FROM a.host_is_superhost)),
hist_hosts AS (
  SELECT host_id, host_name, host_neighbourhood, host_since, host_is_superhost,
    md5(CAST(host_id AS VARCHAR) || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S')) AS scd_id,
    updated_at, valid_from, valid_to
  FROM hist_hosts_raw),
lb_first AS (
  SELECT md5(CAST(listing_id AS VARCHAR) || '-' || CAST(scraped_date AS VARCHAR)) AS surrogate_key,
    scrape_id, scraped_date, listing_id, host_id, listing_neighbourhood, property_type, room_type,
    accommodates, price, has_availability, availability_30
  FROM dedup_first),
lb_all AS (
  SELECT md5(CAST(listing_id AS VARCHAR) || '-' || CAST(scraped_date AS VARCHAR)) AS surrogate_key,
    scrape_id, scraped_date, listing_id, host_id, listing_neighbourhood, property_type, room_type,
    accommodates, price, has_availability, availability_30
  FROM dedup_all),
hist_listings_raw AS (
  SELECT f.*, TIMESTAMP '2020-11-01 00:00:00' AS updated_at, TIMESTAMP '2020-11-01 00:00:00' AS valid_from,
    CASE WHEN a.surrogate_key IS NOT NULL AND NOT (
      f.scrape_id IS NOT DISTINCT FROM a.scrape_id AND f.host_id IS NOT DISTINCT FROM a.host_id
      AND f.listing_neighbourhood IS NOT DISTINCT FROM a.listing_neighbourhood
      AND f.property_type IS NOT DISTINCT FROM a.property_type AND f.room_type IS NOT DISTINCT FROM a.room_type
      AND f.accommodates IS NOT DISTINCT FROM a.accommodates AND f.price IS NOT DISTINCT FROM a.price
      AND f.has_availability IS NOT DISTINCT FROM a.has_availability
      AND f.availability_30 IS NOT DISTINCT FROM a.availability_30)
    THEN TIMESTAMP '2021-10-01 00:00:00' END AS valid_to
  FROM lb_first f LEFT JOIN lb_all a ON f.surrogate_key = a.surrogate_key
  UNION ALL
  SELECT a.*, TIMESTAMP '2021-10-01 00:00:00', TIMESTAMP '2021-10-01 00:00:00', CAST(NULL AS TIMESTAMP)
  FROM lb_all a LEFT JOIN lb_first f ON f.surrogate_key = a.surrogate_key
  WHERE f.surrogate_key IS NULL OR NOT (
      f.scrape_id IS NOT DISTINCT FROM a.scrape_id AND f.host_id IS NOT DISTINCT FROM a.host_id
      AND f.listing_neighbourhood IS NOT DISTINCT FROM a.listing_neighbourhood
      AND f.property_type IS NOT DISTINCT FROM a.property_type AND f.room_type IS NOT DISTINCT FROM a.room_type
      AND f.accommodates IS NOT DISTINCT FROM a.accommodates AND f.price IS NOT DISTINCT FROM a.price
      AND f.has_availability IS NOT DISTINCT FROM a.has_availability
      AND f.availability_30 IS NOT DISTINCT FROM a.availability_30)),
hist_listings AS (
  SELECT *, md5(surrogate_key || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S')) AS scd_id
  FROM hist_listings_raw),
d_host AS (
  SELECT md5(scd_id || '-' || strftime(valid_from, '%Y-%m-%d %H:%M:%S')) AS host_sk, host_id, host_name,
    host_neighbourhood, host_since, host_is_superhost, updated_at, valid_from, valid_to,
    valid_to IS NULL AS is_current
  FROM hist_hosts),
d_listing AS (
  SELECT md5(CAST(listing_id AS VARCHAR) || '-' || CAST(scraped_date AS VARCHAR) || '-'
      || strftime(valid_from, '%Y-%m-%d %H:%M:%S')) AS listing_sk,
    listing_id, scraped_date, host_id, listing_neighbourhood, property_type, room_type, accommodates,
    has_availability, availability_30, updated_at, valid_from, valid_to, valid_to IS NULL AS is_current,
    price
  FROM hist_listings),
d_lga AS (
  SELECT md5(CAST(lga_code AS VARCHAR) || '-2021-10-01 00:00:00') AS lga_sk, lga_code, lga_name,
    TIMESTAMP '2021-10-01 00:00:00' AS updated_at, TIMESTAMP '2021-10-01 00:00:00' AS valid_from,
    CAST(NULL AS TIMESTAMP) AS valid_to, TRUE AS is_current
  FROM area_codes),
fact AS (
  SELECT l.listing_sk, h.host_sk, g.lga_sk, l.scraped_date, l.price, l.availability_30,
    coalesce(r.number_of_reviews, 0) AS number_of_reviews,
    coalesce(r.review_scores_rating, 0) AS review_scores_rating,
    coalesce(r.review_scores_accuracy, 0) AS review_scores_accuracy,
    coalesce(r.review_scores_cleanliness, 0) AS review_scores_cleanliness,
    coalesce(r.review_scores_checkin, 0) AS review_scores_checkin,
    coalesce(r.review_scores_communication, 0) AS review_scores_communication,
    coalesce(r.review_scores_value, 0) AS review_scores_value,
    CASE WHEN l.has_availability THEN 1 ELSE 0 END AS active_listing,
    CASE WHEN l.has_availability THEN 30 - l.availability_30 END AS number_of_stays,
    CAST(CASE WHEN l.has_availability THEN (30 - l.availability_30) * CAST(l.price AS BIGINT) END AS BIGINT)
      AS estimated_revenue,
    l.listing_id, l.host_id, l.listing_neighbourhood, l.property_type, l.room_type, l.accommodates,
    h.host_is_superhost, h.host_neighbourhood, g.lga_code, g.lga_name
  FROM d_listing l
  JOIN dedup_all r ON r.listing_id = l.listing_id AND r.scraped_date = l.scraped_date
  JOIN d_host h ON h.host_id = l.host_id AND h.is_current
  JOIN d_lga g ON g.lga_name = l.listing_neighbourhood AND g.is_current
  WHERE l.is_current)
