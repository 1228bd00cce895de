SELECT request_id, if(search_key IS NOT NULL AND request.page >= 0, 'ok', 'rejected') AS status,
       if(status = 'ok', coalesce(hotel_ids, []), NULL) AS hotel_ids
FROM ${distinct_requests} request
LEFT JOIN ${paginate} result ON province = normalized_key AND result.page = request.page
