WITH clean_listings AS ${prepare_listings}
SELECT * EXCLUDE (domain_id, domain_hotel_id, final_amount_min)
         REPLACE (list_min([offer.price FOR offer IN suggest]) AS price),
       len(suggest) AS n_offers
FROM ${hotel_offers}
