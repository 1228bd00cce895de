-- The clean listings of a run that sees only the first two weeks of the crawl.
WITH listings AS (FROM listings WHERE crawled_at < TIMESTAMPTZ '2024-03-18 00:00:00+00'),
     prices AS (FROM prices WHERE crawled_at < TIMESTAMPTZ '2024-03-18 00:00:00+00'),
     reviews AS (FROM reviews WHERE crawled_at < TIMESTAMPTZ '2024-03-18 00:00:00+00')
SELECT * FROM ${prepare_listings}
