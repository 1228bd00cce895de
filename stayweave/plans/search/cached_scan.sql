SELECT province, count(*) AS n_hotels, arg_min(id, position) AS id, arg_min(rank, position) AS rank
FROM ${ranked_hotels}
GROUP BY ALL
