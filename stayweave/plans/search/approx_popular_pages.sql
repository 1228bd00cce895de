SELECT normalized_key, page, count(*) AS n_requests, sum(count(*)) OVER ()::BIGINT AS total_requests
FROM ${distinct_requests}
WHERE normalized_key IS NOT NULL AND page >= 0
GROUP BY normalized_key, page
QUALIFY n_requests >= total_requests * 0.0045::DOUBLE
