SELECT province, id, rank, position, page FROM ${ranked_hotels}
