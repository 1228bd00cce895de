WITH pairs AS (
    SELECT master_id, domain_id, domain_hotel_id,
           masters.star_number AS master_stars, crawl.star_number AS listing_stars,
           masters.overall_score AS master_score, crawl.overall_score AS listing_score
    FROM ${match_listings_to_masters}
    JOIN ${dedupe_by_key} crawl USING (domain_id, domain_hotel_id)
    JOIN masters ON masters.id = master_id
)
SELECT master_id, domain_id, domain_hotel_id, 'star_number' AS attribute,
       master_stars::DOUBLE AS master_value, listing_stars::DOUBLE AS listing_value
FROM pairs
WHERE master_stars BETWEEN 1 AND 5 AND listing_stars BETWEEN 1 AND 5 AND master_stars <> listing_stars
UNION ALL
SELECT master_id, domain_id, domain_hotel_id, 'overall_score', master_score, listing_score
FROM pairs
WHERE master_score > 0 AND master_score <= 10 AND listing_score > 0 AND listing_score <= 10
  AND isfinite(master_score - listing_score) AND round(abs(master_score - listing_score), 6) > 1
