SELECT id, province, price, rank, len(suggest) AS n_offers FROM ${build_catalog}
