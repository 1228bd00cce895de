WITH first_run AS ${early_listings}, second_run AS ${prepare_listings}
SELECT second_run.*, CASE
    WHEN first_run.hotel_id IS NULL THEN 'inserted'
    WHEN first_run IS DISTINCT FROM second_run THEN 'updated'
    ELSE 'unchanged'
END AS outcome
FROM second_run
LEFT JOIN first_run USING (domain_id, domain_hotel_id)
UNION ALL
SELECT *, 'retained' FROM first_run ANTI JOIN second_run USING (domain_id, domain_hotel_id)
