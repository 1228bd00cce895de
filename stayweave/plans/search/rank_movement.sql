WITH earlier AS (
    SELECT id, province,
           row_number() OVER (PARTITION BY province ORDER BY round(rank, 6) DESC, id) AS old_position
    FROM ${early_catalog}
    WHERE price <> '0' AND COLUMNS(*) IS NOT NULL
)
SELECT id, province, old_position, position AS new_position,
       old_position - position AS places_gained,
       CASE WHEN old_position <= 5 AND position <= 5 THEN 'stayed' WHEN position <= 5 THEN 'entered'
            WHEN old_position <= 5 THEN 'left' ELSE 'outside' END AS first_page
FROM earlier
FULL JOIN ${ranked_hotels} USING (id, province)
