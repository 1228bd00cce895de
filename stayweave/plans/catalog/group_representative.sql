SELECT id, domain_id, domain_hotel_id, provider, province, rank, review FROM ${consolidated_hotels}
