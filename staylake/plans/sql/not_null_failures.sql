SELECT scrape_id, scraped_date, listing_id, host_id, listing_neighbourhood, property_type, room_type, accommodates,
  price, has_availability, availability_30
FROM listing_scrapes WHERE listing_id IS NULL
