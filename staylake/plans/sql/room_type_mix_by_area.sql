-- after: warehouse
, l AS (
  SELECT listing_id, arg_max_null(room_type, scraped_date) AS room_type, arg_max_null(listing_neighbourhood, scraped_date) AS nb
  FROM dedup_all GROUP BY 1)
SELECT a.lga_code, count(*) AS listings,
  count(*) FILTER (WHERE room_type = 'Entire home/apt') / count(*) AS entire_home_share,
  count(*) FILTER (WHERE room_type = 'Private room') / count(*) AS private_room_share,
  count(*) FILTER (WHERE room_type = 'Shared room') / count(*) AS shared_room_share,
  count(*) FILTER (WHERE room_type = 'Hotel room') / count(*) AS hotel_room_share,
  count(*) FILTER (WHERE room_type IS NULL OR room_type NOT IN ('Entire home/apt', 'Private room', 'Shared room',
    'Hotel room')) / count(*) AS other_share
FROM l JOIN area_codes a ON a.lga_name = l.nb GROUP BY 1
