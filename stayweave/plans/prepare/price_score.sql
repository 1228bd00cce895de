SELECT *, 1 / (1 + exp(-final_amount_min / 2000000)) AS price_score FROM ${lowest_prices}
