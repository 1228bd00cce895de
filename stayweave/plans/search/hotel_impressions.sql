SELECT id, province, position, count(request_id) AS n_impressions,
       count(DISTINCT visitor_id) AS n_visitors,
       n_impressions / nullif(sum(n_impressions) OVER (PARTITION BY province), 0) AS impression_share
FROM ${ranked_hotels}
LEFT JOIN ${shown_hotels} USING (id)
GROUP BY id, province, position
