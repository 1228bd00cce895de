WITH flags AS (
    SELECT *
    FROM ${match_listings_to_masters}
    JOIN ${rename_projection} USING (domain_id, domain_hotel_id)
    LEFT JOIN ${join_quality} USING (hotel_id)
), votes AS (
    SELECT master_id, amenity, count(*) FILTER (flag = 1) AS ayes, count(*) FILTER (flag = 0) AS noes
    FROM flags UNPIVOT INCLUDE NULLS (flag FOR amenity IN (
        night_club, relax_spa, relax_massage, relax_steam_room, relax_outdoor_pool, relax_sauna
    ))
    GROUP BY ALL
)
SELECT master_id,
       coalesce(list(amenity ORDER BY amenity) FILTER (ayes > noes), []) AS offered,
       coalesce(list(amenity ORDER BY amenity) FILTER (ayes > 0 AND noes > 0), []) AS disputed,
       coalesce(list(amenity ORDER BY amenity) FILTER (ayes + noes = 0), []) AS unreported
FROM votes
GROUP BY ALL
