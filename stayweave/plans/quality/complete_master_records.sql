WITH records AS (
    SELECT id, true AS is_master, star_number, overall_score, checkin_time, checkout_time FROM masters
    UNION ALL
    SELECT master_id, false, star_number, overall_score, checkin_time, checkout_time
    FROM ${match_listings_to_masters}
    JOIN ${dedupe_by_key} USING (domain_id, domain_hotel_id)
), known AS (
    SELECT id, is_master, if(star_number BETWEEN 1 AND 5, star_number, NULL) AS stars,
           if(isfinite(overall_score) AND overall_score > 0 AND overall_score <= 10,
              overall_score, NULL) AS score,
           nullif(checkin_time, '') AS checkin, nullif(checkout_time, '') AS checkout
    FROM records
), votes AS (
    SELECT *, count(stars) OVER (PARTITION BY id, stars) AS for_stars,
           count(checkin) OVER (PARTITION BY id, checkin) AS for_checkin,
           count(checkout) OVER (PARTITION BY id, checkout) AS for_checkout
    FROM known
    WHERE NOT is_master
), listed AS (
    SELECT id, first(stars ORDER BY for_stars DESC, stars) AS stars, avg(score) AS score,
           first(checkin ORDER BY for_checkin DESC, checkin) AS checkin,
           first(checkout ORDER BY for_checkout DESC, checkout) AS checkout
    FROM votes
    GROUP BY id
)
SELECT id, coalesce(own.stars, listed.stars) AS star_number,
       coalesce(own.score, listed.score) AS overall_score,
       coalesce(own.checkin, listed.checkin) AS checkin_time,
       coalesce(own.checkout, listed.checkout) AS checkout_time,
       (own.stars IS DISTINCT FROM star_number)::INT
           + (own.score IS DISTINCT FROM overall_score)::INT
           + (own.checkin IS DISTINCT FROM checkin_time)::INT
           + (own.checkout IS DISTINCT FROM checkout_time)::INT AS n_filled
FROM known own
LEFT JOIN listed USING (id)
WHERE is_master
