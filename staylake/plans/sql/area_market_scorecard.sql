-- after: warehouse
, b AS (
  SELECT d.*, a.lga_code, CAST(date_trunc('month', d.scraped_date) AS DATE) AS month,
    CASE WHEN d.has_availability THEN (30 - d.availability_30) * CAST(d.price AS BIGINT) END AS revenue
  FROM dedup_all d JOIN area_codes a ON a.lga_name = d.listing_neighbourhood),
l AS (SELECT max(month) AS latest FROM b),
g AS (
  SELECT lga_code, count(DISTINCT listing_id) FILTER (WHERE month = (SELECT latest FROM l)) AS listings_latest,
    count(DISTINCT host_id) AS hosts, CAST(sum(revenue) AS BIGINT) AS revenue
  FROM b GROUP BY 1)
SELECT a.lga_code, a.lga_name, coalesce(g.listings_latest, 0) AS listings_latest, coalesce(g.hosts, 0) AS hosts,
  g.revenue, c.tot_p_p AS population,
  CASE WHEN c.tot_p_p <> 0 THEN 1000.0 * coalesce(g.listings_latest, 0) / c.tot_p_p END AS listings_per_1000
FROM area_codes a LEFT JOIN g USING (lga_code)
LEFT JOIN census_g01_area c ON c.lga_code_2016 = 'LGA' || CAST(a.lga_code AS VARCHAR)
