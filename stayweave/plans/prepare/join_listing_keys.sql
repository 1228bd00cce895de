SELECT * EXCLUDE (cleanliness_score, meal_score)
FROM ${join_quality}
LEFT JOIN ${rename_projection} USING (hotel_id)
QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY domain_id, domain_hotel_id) = 1
