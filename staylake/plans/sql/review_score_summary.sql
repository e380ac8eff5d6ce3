-- after: warehouse
SELECT room_type, CAST(date_trunc('month', scraped_date) AS DATE) AS month, count(review_scores_rating) AS reviewed,
  avg(review_scores_rating) AS avg_rating, avg(review_scores_accuracy) AS avg_accuracy,
  avg(review_scores_cleanliness) AS avg_cleanliness, avg(review_scores_checkin) AS avg_checkin,
  avg(review_scores_communication) AS avg_communication, avg(review_scores_value) AS avg_value,
  CAST(sum(number_of_reviews) AS BIGINT) AS total_reviews
FROM dedup_all GROUP BY 1, 2
