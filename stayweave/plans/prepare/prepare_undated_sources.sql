WITH listings AS (SELECT * REPLACE (NULL::TIMESTAMPTZ AS crawled_at) FROM listings)
SELECT * FROM ${prepare_listings}
