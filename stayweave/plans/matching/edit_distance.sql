WITH texts AS (
    SELECT verdict.*, nullif(master.name_key, '') AS a, nullif(listing.name_key, '') AS b
    FROM ${verdicts} verdict
    LEFT JOIN ${keyed_masters} master USING (master_id)
    LEFT JOIN ${keyed_listings} listing USING (domain_id, domain_hotel_id)
)
SELECT * EXCLUDE (a, b) FROM ${code_point_distances}
