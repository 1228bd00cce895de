SELECT hotel_id, domain_id, domain_hotel_id, scoreservice
FROM ${rename_projection}
LEFT JOIN ${service_score} USING (hotel_id)
