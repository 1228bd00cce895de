WITH clean_listings AS ${prepare_listings}
SELECT domain_id, domain_hotel_id, final_amount_min, scoreservice, price_score, rank, price
FROM ${scored_listings}
