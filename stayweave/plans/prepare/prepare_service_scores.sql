SELECT hotels.*, domain_id, domain_hotel_id, scoreservice
FROM ${join_quality} hotels
JOIN ${join_listing_keys} USING (hotel_id)
JOIN ${service_score} USING (hotel_id)
