SELECT * REPLACE (
    coalesce(star_number, 0) AS star_number,
    if(NOT isnan(overall_score), overall_score, 0) AS overall_score
)
FROM ${dedupe_by_key}
