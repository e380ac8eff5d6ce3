WITH r AS (
  SELECT *, min(loaded_at) OVER (PARTITION BY listing_id, scrape_id, scraped_date, host_id, host_name, host_since,
    host_is_superhost, host_neighbourhood, listing_neighbourhood, property_type, room_type, accommodates, price,
    has_availability, availability_30, number_of_reviews, review_scores_rating, review_scores_accuracy,
    review_scores_cleanliness, review_scores_checkin, review_scores_communication, review_scores_value) AS first_seen
  FROM listing_scrapes),
d AS (
  SELECT source_file, count(*) AS n FROM (
    SELECT DISTINCT source_file, listing_id, scrape_id, scraped_date, host_id, host_name, host_since,
      host_is_superhost, host_neighbourhood, listing_neighbourhood, property_type, room_type, accommodates, price,
      has_availability, availability_30, number_of_reviews, review_scores_rating, review_scores_accuracy,
      review_scores_cleanliness, review_scores_checkin, review_scores_communication, review_scores_value
    FROM listing_scrapes) GROUP BY 1)
SELECT r.source_file, count(*) AS rows, count(*) - any_value(d.n) AS repeated_in_file,
  count(*) FILTER (WHERE first_seen < loaded_at) AS repeated_from_earlier
FROM r JOIN d USING (source_file) GROUP BY 1
