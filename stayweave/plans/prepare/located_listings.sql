SELECT domain_id, domain_hotel_id, id AS hotel_id, name, address, star_number, overall_score,
       checkin_time, checkout_time, province, province_id
FROM ${dedupe_by_key}
JOIN ${join_province} USING (domain_id, domain_hotel_id)
WHERE province_id IS NOT NULL
