-- Each step accepts a provider's first open candidate and strikes those that it conflicts with.
WITH RECURSIVE steps(domain_id, open) AS (
    SELECT domain_id, list_sort(list(struct_pack(distance, master_id, domain_hotel_id)))
    FROM ${match_names_by_edit_distance}
    JOIN masters ON id = master_id
    GROUP BY domain_id, province_id
    UNION ALL
    SELECT domain_id, list_filter(open, lambda pair:
        pair.master_id <> taken.master_id AND pair.domain_hotel_id <> taken.domain_hotel_id)
    FROM (SELECT *, open[1] AS taken FROM steps WHERE len(open) > 0)
)
SELECT domain_id, open[1].domain_hotel_id AS domain_hotel_id, open[1].master_id AS master_id,
       open[1].distance AS distance
FROM steps
WHERE len(open) > 0
