SELECT domain_id, domain_hotel_id, id AS hotel_id FROM ${dedupe_by_key}
