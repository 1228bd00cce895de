SELECT request_id, visitor_id, requested_at, unnest(hotel_ids) AS id
FROM ${distinct_requests}
JOIN ${search_batch} USING (request_id)
