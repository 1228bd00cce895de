SELECT DISTINCT final_amount_min, format('{:,}', round_even(final_amount_min, 0)::HUGEINT) AS price
FROM ${valid_prices}
