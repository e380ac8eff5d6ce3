WITH k AS (SELECT * FROM listing_scrapes WHERE listing_id IS NOT NULL AND scraped_date IS NOT NULL),
v AS (
  SELECT DISTINCT listing_id, scraped_date, scrape_id, host_id, host_name, host_since, host_is_superhost,
    host_neighbourhood, listing_neighbourhood, property_type, room_type, accommodates, price, has_availability,
    availability_30, number_of_reviews, review_scores_rating, review_scores_accuracy, review_scores_cleanliness,
    review_scores_checkin, review_scores_communication, review_scores_value FROM k),
per AS (
  SELECT listing_id, scraped_date, count(*) AS versions,
    count(DISTINCT coalesce(CAST(price AS VARCHAR), '<null>')) > 1 AS price_changed,
    count(DISTINCT coalesce(CAST(availability_30 AS VARCHAR), '<null>')) > 1 AS availability_changed
  FROM v GROUP BY 1, 2 HAVING count(*) >= 2),
l AS (SELECT listing_id, scraped_date, min(loaded_at) AS f, max(loaded_at) AS t FROM k GROUP BY 1, 2)
SELECT per.listing_id, per.scraped_date, per.versions, l.f AS first_loaded_at, l.t AS last_loaded_at,
  per.price_changed, per.availability_changed
FROM per JOIN l USING (listing_id, scraped_date)
