WITH hotel AS ${ranked_hotels}, entries AS (
    SELECT province, id, position, 'stars' AS facet, star_number::VARCHAR AS facet_value FROM hotel
    UNION
    SELECT province, id, position, 'provider', unnest(suggest).provider FROM hotel
    UNION
    SELECT province, id, position, 'price',
           least(replace(price, ',', '')::HUGEINT // 1000000, 5)::VARCHAR
    FROM hotel
)
SELECT province, facet, facet_value, count(*) AS n_hotels, list(id ORDER BY position)[:5] AS top_ids
FROM entries
WHERE facet_value <> ''
GROUP BY ALL
