SELECT normalized_key, CASE
    WHEN normalized_key IN (SELECT province FROM ${ranked_hotels}) THEN 'past_last_page'
    WHEN normalized_key IN (SELECT name_no_accent FROM provinces) THEN 'no_hotels'
    WHEN normalized_key IN (SELECT locality FROM locality_aliases) THEN 'locality'
    ELSE 'unknown'
END AS reason,
count(*) AS n_requests, count(DISTINCT visitor_id) AS n_visitors,
max(requested_at) AS last_requested_at
FROM ${distinct_requests}
JOIN ${search_batch} USING (request_id)
WHERE len(hotel_ids) = 0
GROUP BY normalized_key
