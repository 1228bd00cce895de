WITH repaired AS (
    WITH clean_listings AS (
        SELECT *
        FROM ${prepare_listings}
        SEMI JOIN (FROM listings WHERE crawled_at >= TIMESTAMPTZ '2024-03-18 00:00:00+00')
            USING (domain_id, domain_hotel_id)
    )
    SELECT * FROM ${hotel_offers}
)
SELECT id, if(repaired.price IS NULL, 'deleted', 'updated') AS action,
       len(original.suggest) AS offers_before, coalesce(len(repaired.suggest), 0) AS offers_after,
       original.price AS price_before, repaired.price AS price_after
FROM ${build_catalog} original
LEFT JOIN repaired USING (id)
WHERE offers_after < offers_before
