-- after: warehouse
SELECT surrogate_key, scrape_id, scraped_date, listing_id, host_id, listing_neighbourhood, property_type, room_type,
  accommodates, price, has_availability, availability_30, scd_id, updated_at, valid_from, valid_to
FROM hist_listings
