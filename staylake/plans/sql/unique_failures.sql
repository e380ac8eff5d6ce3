SELECT listing_id, scraped_date, count(*) AS occurrences,
  count(DISTINCT (scrape_id, host_id, host_name, host_since, host_is_superhost, host_neighbourhood,
    listing_neighbourhood, property_type, room_type, accommodates, price, has_availability, availability_30,
    number_of_reviews, review_scores_rating, review_scores_accuracy, review_scores_cleanliness,
    review_scores_checkin, review_scores_communication, review_scores_value)) AS distinct_versions
FROM listing_scrapes WHERE listing_id IS NOT NULL AND scraped_date IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
