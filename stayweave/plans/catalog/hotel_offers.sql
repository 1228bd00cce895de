-- Reads clean_listings, which the enclosing statement defines. Empty name keys are still included.
SELECT master_id AS id, domain AS provider, province, name_key AS name, rank, review, master.address,
       coalesce(master.star_number, 0) AS star_number,
       if(NOT isnan(master.overall_score), master.overall_score, 0) AS overall_score,
       master.checkin_time, master.checkout_time, price,
       list({'provider': coalesce(domain, ''), 'price': price, 'url': coalesce(url, '')})
           OVER (offers ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS suggest,
       domain_id, domain_hotel_id, final_amount_min
FROM ${scored_listings}
JOIN ${normalize_hotel_names} USING (name)
JOIN ${keyed_masters} master USING (province_id, name_key)
WINDOW offers AS (
    PARTITION BY master_id ORDER BY final_amount_min = 0, final_amount_min, domain_id, domain_hotel_id
)
QUALIFY row_number() OVER offers = 1
