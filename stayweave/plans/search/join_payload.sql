SELECT id, province, rank, suggest FROM ${ranked_hotels} WHERE position <= 5
