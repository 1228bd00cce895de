SELECT domain_id, domain_hotel_id, place, coalesce(province, place) AS province
FROM ${exclude_region}
LEFT JOIN locality_aliases ON locality = place
