SELECT domain_id, domain_hotel_id, min(url) AS url
FROM ${listing_keys}
LEFT JOIN urls USING (domain_id, domain_hotel_id)
GROUP BY ALL
