SELECT province, page, list(id ORDER BY position) AS hotel_ids FROM ${ranked_hotels} GROUP BY ALL
