SELECT master_id, domain_id, domain_hotel_id, last(is_match ORDER BY labeled_at, label_id) AS is_match
FROM match_labels
WHERE is_match IS NOT NULL
GROUP BY ALL
