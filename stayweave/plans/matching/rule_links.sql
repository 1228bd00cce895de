-- The pairs that each match rule accepts; a lower strictness number is the better link.
SELECT 'exact' AS method, 0 AS strictness, master_id, domain_id, domain_hotel_id
FROM ${match_listings_to_masters}
UNION ALL
SELECT 'words', 1, master_id, domain_id, domain_hotel_id FROM ${match_names_any_word_order}
UNION ALL
SELECT 'edit', 2 + distance, master_id, domain_id, domain_hotel_id
FROM ${match_names_by_edit_distance}
UNION ALL
SELECT 'street', 5, master_id, domain_id, domain_hotel_id FROM ${match_by_street_address}
