WITH master AS (
    SELECT master_id, province_id, unnest(grams) AS gram, len(grams) AS n_grams
    FROM (
        SELECT *, list_distinct([name_key[i:i + 2] FOR i IN range(1, length(name_key) - 1)]) AS grams
        FROM ${keyed_masters}
    )
), listing AS (
    SELECT domain_id, domain_hotel_id, province_id, unnest(grams) AS gram, len(grams) AS n_grams
    FROM (
        SELECT *, list_distinct([name_key[i:i + 2] FOR i IN range(1, length(name_key) - 1)]) AS grams
        FROM ${keyed_listings}
    )
)
SELECT master_id, domain_id, domain_hotel_id,
       count(*) / (max(master.n_grams + listing.n_grams) - count(*)) AS similarity
FROM master
JOIN listing USING (province_id, gram)
GROUP BY ALL
HAVING similarity >= 0.6
