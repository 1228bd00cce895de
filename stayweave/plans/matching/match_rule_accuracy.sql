WITH verdict AS ${verdicts}, accepted AS (
    SELECT method, is_match
    FROM ${rule_links}
    JOIN verdict USING (master_id, domain_id, domain_hotel_id)
), counts AS (
    SELECT method,
           count(*) FILTER (is_match) AS true_positives,
           count(*) FILTER (NOT is_match) AS false_positives
    FROM (VALUES ('exact'), ('words'), ('edit'), ('street')) rules(method)
    LEFT JOIN accepted USING (method)
    GROUP BY ALL
)
SELECT *,
       (SELECT count(*) FROM verdict WHERE is_match) - true_positives AS false_negatives,
       (SELECT count(*) FROM verdict WHERE NOT is_match) - false_positives AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS match_precision,
       true_positives / nullif((SELECT count(*) FROM verdict WHERE is_match), 0) AS match_recall
FROM counts
