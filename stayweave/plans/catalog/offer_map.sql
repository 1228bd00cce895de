SELECT domain_id, domain_hotel_id, unnest(['provider', 'price', 'url']) AS field,
       unnest([coalesce(domain, ''), price, coalesce(url, '')]) AS value
FROM ${prepare_listings}
JOIN ${score_listings} USING (domain_id, domain_hotel_id)
