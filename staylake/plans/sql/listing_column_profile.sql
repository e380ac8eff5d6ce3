-- Profile of each raw listing column per scrape month.
SELECT 'listing_id' AS column_name, CAST(date_trunc('month', scraped_date) AS DATE) AS month, count(*) AS rows,
  count(*) FILTER (WHERE listing_id IS NULL) AS nulls, 0 AS blanks, count(DISTINCT listing_id) AS distinct_values,
  CAST(NULL AS INTEGER) AS max_length
FROM listing_scrapes GROUP BY 2
UNION ALL
SELECT 'scrape_id' AS column_name, CAST(date_trunc('month', scraped_date) AS DATE) AS month, count(*) AS rows,
  count(*) FILTER (WHERE scrape_id IS NULL) AS nulls, 0 AS blanks, count(DISTINCT scrape_id) AS distinct_values,
  CAST(NULL AS INTEGER) AS max_length
FROM listing_scrapes GROUP BY 2
UNION ALL
SELECT 'scraped_date' AS column_name, CAST(date_trunc('month', scraped_date) AS DATE) AS month, count(*) AS rows,
  count(*) FILTER (WHERE scraped_date IS NULL) AS nulls, 0 AS blanks, count(DISTINCT scraped_date) AS distinct_values,
  CAST(NULL AS INTEGER) AS max_length
FROM listing_scrapes GROUP BY 2
UNION ALL
SELECT 'host_id' AS column_name, CAST(date_trunc('month', scraped_date) AS DATE) AS month, count(*) AS rows,
  count(*) FILTER (WHERE host_id IS NULL) AS nulls, 0 AS blanks, count(DISTINCT host_id) AS distinct_values,
  CAST(NULL AS INTEGER) AS max_length
FROM listing_scrapes GROUP BY 2
UNION ALL
SELECT 'host_name' AS column_name, CAST(date_trunc('month', scraped_date) AS DATE) AS month, count(*) AS rows,
  count(*) FILTER (WHERE host_name IS NULL) AS nulls, count(*) FILTER (WHERE trim(host_name) = '') AS blanks, count(DISTINCT host_name) AS distinct_values,
  CAST(max(length(host_name)) AS INTEGER) AS max_length
FROM listing_scrapes GROUP BY 2
UNION ALL
SELECT 'host_since' AS column_name, CAST(date_trunc('month', scraped_date) AS DATE) AS month, count(*) AS rows,
  count(*) FILTER (WHERE host_since IS NULL) AS nulls, 0 AS blanks, count(DISTINCT host_since) AS distinct_values,
  CAST(NULL AS INTEGER) AS max_length
FROM listing_scrapes GROUP BY 2
UNION ALL
SELECT 'host_is_superhost' AS column_name, CAST(date_trunc('month', scraped_date) AS DATE) AS month, count(*) AS rows,
  count(*) FILTER (WHERE host_is_superhost IS NULL) AS nulls, 0 AS blanks, count(DISTINCT host_is_superhost) AS distinct_values,
  CAST(NULL AS INTEGER) AS max_length
FROM listing_scrapes GROUP BY 2
UNION ALL
SELECT 'host_neighbourhood' AS column_name, CAST(date_trunc('month', scraped_date) AS DATE) AS month, count(*) AS rows,
  count(*) FILTER (WHERE host_neighbourhood IS NULL) AS nulls, count(*) FILTER (WHERE trim(host_neighbourhood) = '') AS blanks, count(DISTINCT host_neighbourhood) AS distinct_values,
  CAST(max(length(host_neighbourhood)) AS INTEGER) AS max_length
FROM listing_scrapes GROUP BY 2
UNION ALL
SELECT 'listing_neighbourhood' AS column_name, CAST(date_trunc('month', scraped_date) AS DATE) AS month, count(*) AS rows,
  count(*) FILTER (WHERE listing_neighbourhood IS NULL) AS nulls, count(*) FILTER (WHERE trim(listing_neighbourhood) = '') AS blanks, count(DISTINCT listing_neighbourhood) AS distinct_values,
  CAST(max(length(listing_neighbourhood)) AS INTEGER) AS max_length
FROM listing_scrapes GROUP BY 2
UNION ALL
SELECT 'property_type' AS column_name, CAST(date_trunc('month', scraped_date) AS DATE) AS month, count(*) AS rows,
  count(*) FILTER (WHERE property_type IS NULL) AS nulls, count(*) FILTER (WHERE trim(property_type) = '') AS blanks, count(DISTINCT property_type) AS distinct_values,
  CAST(max(length(property_type)) AS INTEGER) AS max_length
FROM listing_scrapes GROUP BY 2
UNION ALL
SELECT 'room_type' AS column_name, CAST(date_trunc('month', scraped_date) AS DATE) AS month, count(*) AS rows,
  count(*) FILTER (WHERE room_type IS NULL) AS nulls, count(*) FILTER (WHERE trim(room_type) = '') AS blanks, count(DISTINCT room_type) AS distinct_values,
  CAST(max(length(room_type)) AS INTEGER) AS max_length
FROM listing_scrapes GROUP BY 2
UNION ALL
SELECT 'accommodates' AS column_name, CAST(date_trunc('month', scraped_date) AS DATE) AS month, count(*) AS rows,
  count(*) FILTER (WHERE accommodates IS NULL) AS nulls, 0 AS blanks, count(DISTINCT accommodates) AS distinct_values,
  CAST(NULL AS INTEGER) AS max_length
FROM listing_scrapes GROUP BY 2
UNION ALL
SELECT 'price' AS column_name, CAST(date_trunc('month', scraped_date) AS DATE) AS month, count(*) AS rows,
  count(*) FILTER (WHERE price IS NULL) AS nulls, 0 AS blanks, count(DISTINCT price) AS distinct_values,
  CAST(NULL AS INTEGER) AS max_length
FROM listing_scrapes GROUP BY 2
UNION ALL
SELECT 'has_availability' AS column_name, CAST(date_trunc('month', scraped_date) AS DATE) AS month, count(*) AS rows,
  count(*) FILTER (WHERE has_availability IS NULL) AS nulls, 0 AS blanks, count(DISTINCT has_availability) AS distinct_values,
  CAST(NULL AS INTEGER) AS max_length
FROM listing_scrapes GROUP BY 2
UNION ALL
SELECT 'availability_30' AS column_name, CAST(date_trunc('month', scraped_date) AS DATE) AS month, count(*) AS rows,
  count(*) FILTER (WHERE availability_30 IS NULL) AS nulls, 0 AS blanks, count(DISTINCT availability_30) AS distinct_values,
  CAST(NULL AS INTEGER) AS max_length
FROM listing_scrapes GROUP BY 2
UNION ALL
SELECT 'number_of_reviews' AS column_name, CAST(date_trunc('month', scraped_date) AS DATE) AS month, count(*) AS rows,
  count(*) FILTER (WHERE number_of_reviews IS NULL) AS nulls, 0 AS blanks, count(DISTINCT number_of_reviews) AS distinct_values,
  CAST(NULL AS INTEGER) AS max_length
FROM listing_scrapes GROUP BY 2
UNION ALL
SELECT 'review_scores_rating' AS column_name, CAST(date_trunc('month', scraped_date) AS DATE) AS month, count(*) AS rows,
  count(*) FILTER (WHERE review_scores_rating IS NULL) AS nulls, 0 AS blanks, count(DISTINCT review_scores_rating) AS distinct_values,
  CAST(NULL AS INTEGER) AS max_length
FROM listing_scrapes GROUP BY 2
UNION ALL
SELECT 'review_scores_accuracy' AS column_name, CAST(date_trunc('month', scraped_date) AS DATE) AS month, count(*) AS rows,
  count(*) FILTER (WHERE review_scores_accuracy IS NULL) AS nulls, 0 AS blanks, count(DISTINCT review_scores_accuracy) AS distinct_values,
  CAST(NULL AS INTEGER) AS max_length
FROM listing_scrapes GROUP BY 2
UNION ALL
SELECT 'review_scores_cleanliness' AS column_name, CAST(date_trunc('month', scraped_date) AS DATE) AS month, count(*) AS rows,
  count(*) FILTER (WHERE review_scores_cleanliness IS NULL) AS nulls, 0 AS blanks, count(DISTINCT review_scores_cleanliness) AS distinct_values,
  CAST(NULL AS INTEGER) AS max_length
FROM listing_scrapes GROUP BY 2
UNION ALL
SELECT 'review_scores_checkin' AS column_name, CAST(date_trunc('month', scraped_date) AS DATE) AS month, count(*) AS rows,
  count(*) FILTER (WHERE review_scores_checkin IS NULL) AS nulls, 0 AS blanks, count(DISTINCT review_scores_checkin) AS distinct_values,
  CAST(NULL AS INTEGER) AS max_length
FROM listing_scrapes GROUP BY 2
UNION ALL
SELECT 'review_scores_communication' AS column_name, CAST(date_trunc('month', scraped_date) AS DATE) AS month, count(*) AS rows,
  count(*) FILTER (WHERE review_scores_communication IS NULL) AS nulls, 0 AS blanks, count(DISTINCT review_scores_communication) AS distinct_values,
  CAST(NULL AS INTEGER) AS max_length
FROM listing_scrapes GROUP BY 2
UNION ALL
SELECT 'review_scores_value' AS column_name, CAST(date_trunc('month', scraped_date) AS DATE) AS month, count(*) AS rows,
  count(*) FILTER (WHERE review_scores_value IS NULL) AS nulls, 0 AS blanks, count(DISTINCT review_scores_value) AS distinct_values,
  CAST(NULL AS INTEGER) AS max_length
FROM listing_scrapes GROUP BY 2
