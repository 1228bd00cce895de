WITH RECURSIVE records AS (
    SELECT 'm:' || master_id AS record_id, province_id, name_key, street_key FROM ${keyed_masters}
    UNION ALL
    SELECT concat_ws(':', 'l', domain_id, domain_hotel_id), province_id, name_key, street_key
    FROM ${keyed_listings}
), shared AS (
    SELECT record_id, province_id, 'street ' || street_key AS key FROM records
    UNION ALL
    SELECT record_id, province_id, 'name ' || name_key
    FROM records
    LEFT JOIN provinces ON id = province_id
    WHERE name_key <> '' AND name_key IS DISTINCT FROM name_no_accent
), edges AS MATERIALIZED (
    SELECT DISTINCT one.record_id AS source, other.record_id AS target
    FROM shared one
    JOIN shared other USING (province_id, key)
), reach(record_id, reached) AS (
    SELECT record_id, record_id FROM records
    UNION
    SELECT record_id, target FROM reach JOIN edges ON source = reached
)
SELECT record_id, min(reached) AS cluster_id, count(*) AS n_records,
       count(*) FILTER (starts_with(reached, 'm:')) AS n_masters
FROM reach
GROUP BY ALL
