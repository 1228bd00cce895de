-- Each iteration's row set is the claims with their weights at its start.
WITH RECURSIVE iterations AS (
    SELECT DISTINCT 1 AS iteration, master_id, domain_id, star_number, 1::DOUBLE AS weight
    FROM ${match_listings_to_masters}
    JOIN ${dedupe_by_key} USING (domain_id, domain_hotel_id)
    WHERE star_number BETWEEN 1 AND 5
    UNION ALL
    SELECT iteration + 1, master_id, domain_id, star_number,
           (sum((star_number = consensus)::INT) OVER provider + 1) / (count(*) OVER provider + 2)
    FROM (
        SELECT *, first(star_number)
            OVER (PARTITION BY master_id ORDER BY round(total, 9) DESC, star_number) AS consensus
        FROM (
            SELECT *, sum(weight) OVER (PARTITION BY master_id, star_number) AS total
            FROM iterations
            WHERE iteration < 10
        )
    )
    WINDOW provider AS (PARTITION BY domain_id)
)
SELECT master_id, star_number, sum(weight) / sum(sum(weight)) OVER hotel AS support,
       sum(count(*)) OVER hotel::BIGINT AS n_claims
FROM iterations
WHERE iteration = 10
GROUP BY master_id, star_number
WINDOW hotel AS (PARTITION BY master_id)
QUALIFY row_number() OVER (hotel ORDER BY round(sum(weight), 9) DESC, star_number) = 1
