WITH votes AS (
    SELECT *, count(vote) OVER (PARTITION BY place, vote) AS n_votes FROM ${province_votes}
)
SELECT place, count(*) AS n_listings, count(vote) AS n_voters,
       first(vote ORDER BY n_votes DESC, vote) AS province_id, max(n_votes) AS n_votes
FROM votes
WHERE place <> ''
GROUP BY place
