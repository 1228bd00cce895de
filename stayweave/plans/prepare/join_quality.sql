WITH flags AS (
    SELECT *
    FROM amenities
    WHERE hotel_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY hotel_id
        ORDER BY night_club, relax_spa, relax_massage, relax_steam_room, relax_outdoor_pool,
                 relax_sauna
    ) = 1
), finite AS (
    SELECT hotel_id,
           if(isfinite(cleanliness_score), cleanliness_score, NULL) AS cleanliness_score,
           if(isfinite(meal_score), meal_score, NULL) AS meal_score
    FROM quality
), scores AS (
    SELECT *
    FROM finite
    QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY cleanliness_score, meal_score) = 1
)
SELECT * FROM flags LEFT JOIN scores USING (hotel_id)
