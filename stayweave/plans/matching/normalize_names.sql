SELECT domain_id, domain_hotel_id, name, province_id, name_key FROM ${keyed_listings}
