SELECT province, id, rank FROM ${ranked_hotels} WHERE position > 5
