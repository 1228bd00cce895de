SELECT domain_id, domain_hotel_id, hotel_id, places.place, province, province_id, CASE
    WHEN hotel_id IS NULL THEN 'no_address'
    WHEN places.place = 'trung quoc' THEN 'foreign'
    WHEN province_id IS NULL THEN 'unresolved'
    ELSE 'located'
END AS status
FROM ${listing_keys}
LEFT JOIN ${rename_projection} USING (domain_id, domain_hotel_id)
LEFT JOIN ${extract_province} places USING (domain_id, domain_hotel_id)
LEFT JOIN ${join_province} USING (domain_id, domain_hotel_id)
