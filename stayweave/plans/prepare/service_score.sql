SELECT hotel_id, 1 / (1 + exp(-(
    relax_spa + relax_massage + relax_outdoor_pool + relax_sauna + cleanliness_score + meal_score
) / 30)) AS scoreservice
FROM ${replace_sentinels}
