-- Hosts linked through shared listings, by iterating least labels to a fixed point.
WITH RECURSIVE pairs AS (
  SELECT DISTINCT host_id, listing_id FROM listing_scrapes WHERE host_id IS NOT NULL AND listing_id IS NOT NULL),
links AS (
  SELECT DISTINCT a.host_id AS h1, b.host_id AS h2 FROM pairs a JOIN pairs b USING (listing_id)),
reach(h, g) AS (
  SELECT h1, h2 FROM links
  UNION
  SELECT r.h, l.h2 FROM reach r JOIN links l ON l.h1 = r.g),
grp AS (SELECT h AS host_id, min(g) AS group_id FROM reach GROUP BY 1),
hosts AS (SELECT DISTINCT host_id FROM listing_scrapes WHERE host_id IS NOT NULL),
g AS (SELECT h.host_id, coalesce(grp.group_id, h.host_id) AS group_id FROM hosts h LEFT JOIN grp USING (host_id))
SELECT g.host_id, g.group_id, (SELECT count(*) FROM g g2 WHERE g2.group_id = g.group_id) AS group_hosts,
  (SELECT count(DISTINCT p.listing_id) FROM pairs p JOIN g g3 USING (host_id) WHERE g3.group_id = g.group_id)
    AS group_listings
FROM g
