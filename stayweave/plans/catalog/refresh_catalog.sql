WITH second_run AS (
    WITH clean_listings AS ${refresh_prepared_listings}
    SELECT * EXCLUDE (domain_id, domain_hotel_id, final_amount_min)
    FROM ${hotel_offers}
    WHERE name <> ''
)
SELECT *, 2 AS last_run FROM second_run
UNION ALL
SELECT *, 1 FROM ${early_catalog} ANTI JOIN second_run USING (id)
