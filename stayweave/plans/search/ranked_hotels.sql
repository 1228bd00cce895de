SELECT *, row_number() OVER (PARTITION BY province ORDER BY round(rank, 6) DESC, id) AS position,
       ((position - 1) // 5)::INT AS page
FROM ${drop_incomplete}
WHERE price <> '0'
