SELECT hotel_id,
       if(relax_spa = -1, 0, relax_spa)::DOUBLE AS relax_spa,
       if(relax_massage = -1, 0, relax_massage)::DOUBLE AS relax_massage,
       if(relax_outdoor_pool = -1, 0, relax_outdoor_pool)::DOUBLE AS relax_outdoor_pool,
       if(relax_sauna = -1, 0, relax_sauna)::DOUBLE AS relax_sauna,
       if(cleanliness_score = -1, 0, cleanliness_score) AS cleanliness_score,
       if(meal_score = -1, 0, meal_score) AS meal_score
FROM ${join_quality}
