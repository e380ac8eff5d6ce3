SELECT room_type, count(*) AS rows FROM listing_scrapes
WHERE room_type IS NOT NULL AND room_type NOT IN ('Entire home/apt', 'Private room', 'Shared room', 'Hotel room')
GROUP BY 1
