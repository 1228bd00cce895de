SELECT coalesce(name_no_accent, '') AS province,
       to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start,
       count(*) AS n_requests, count(*) FILTER (page = 0) AS n_first_page
FROM ${distinct_requests}
LEFT JOIN (SELECT DISTINCT name_no_accent FROM provinces) ON name_no_accent = normalized_key
GROUP BY ALL
