SELECT province, count(*) AS n_hotels, sum(len(suggest))::BIGINT AS n_offers
FROM ${build_catalog}
GROUP BY ALL
