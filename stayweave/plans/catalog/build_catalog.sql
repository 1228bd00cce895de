SELECT * EXCLUDE (domain_id, domain_hotel_id, final_amount_min) FROM ${consolidated_hotels}
