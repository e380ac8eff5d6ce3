-- after: warehouse
, c AS (
  SELECT lower(trim(suburb_name)) AS k, count(DISTINCT lower(lga_name)) AS candidates, min(lower(lga_name)) AS least
  FROM suburb_area_map WHERE suburb_name IS NOT NULL GROUP BY 1)
SELECT h.host_id, h.host_neighbourhood, coalesce(c.candidates, 0) AS candidates,
  CASE WHEN coalesce(c.candidates, 0) = 0 THEN 'none' WHEN c.candidates = 1 THEN 'unique' ELSE 'ambiguous' END AS status,
  (SELECT min(a.lga_code) FROM area_codes a WHERE lower(a.lga_name) = c.least) AS lga_code
FROM hosts_all h LEFT JOIN c ON c.k = lower(trim(h.host_neighbourhood))
