SELECT id, CASE
    WHEN province_id IS NULL OR province_id NOT BETWEEN 1 AND 63 THEN 'no_province'
    WHEN coalesce(name_key, '') = '' THEN 'no_name'
    WHEN hotel.price IS NULL THEN 'no_offer'
    WHEN hotel.price = '0' THEN 'unpriced'
    WHEN page IS NULL THEN 'incomplete'
    ELSE 'searchable'
END AS status, coalesce(len(hotel.suggest), 0) AS n_offers, page
FROM masters
LEFT JOIN ${normalize_hotel_names} USING (name)
LEFT JOIN ${build_catalog} hotel USING (id)
LEFT JOIN ${sort_by_rank} USING (id)
