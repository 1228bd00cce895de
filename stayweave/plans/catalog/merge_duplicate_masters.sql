WITH duplicates AS (
    SELECT list(master_id) AS ids, min(master_id) AS survivor_id,
           first(star_number ORDER BY (star_number BETWEEN 1 AND 5) IS NOT TRUE, master_id) AS star_number,
           first(overall_score ORDER BY (overall_score > 0 AND overall_score <= 10) IS NOT TRUE, master_id)
               AS overall_score,
           first(checkin_time ORDER BY (checkin_time <> '') IS NOT TRUE, master_id) AS checkin_time,
           first(checkout_time ORDER BY (checkout_time <> '') IS NOT TRUE, master_id) AS checkout_time
    FROM ${keyed_masters}
    WHERE name_key <> '' AND street_key IS NOT NULL
    GROUP BY province_id, name_key, street_key
    HAVING count(*) > 1
)
SELECT unnest(ids) AS id, * EXCLUDE (ids) FROM duplicates
