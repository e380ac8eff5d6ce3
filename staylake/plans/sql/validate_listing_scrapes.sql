SELECT *, CASE WHEN listing_id IS NULL OR scraped_date IS NULL THEN 'null_key' ELSE 'too_long' END AS reason
FROM listing_scrapes
WHERE listing_id IS NULL OR scraped_date IS NULL OR length(host_name) > 50 OR length(host_neighbourhood) > 50
  OR length(listing_neighbourhood) > 50 OR length(property_type) > 50 OR length(room_type) > 50
