SELECT id, final_amount_min, price FROM ${consolidated_hotels}
