WITH typed AS (
    SELECT DISTINCT normalized_key, regexp_extract_all(normalized_key, '[a-z0-9]+') AS wanted
    FROM ${normalize_search_keys}
    ANTI JOIN provinces ON name_no_accent = normalized_key
    WHERE len(wanted) > 0
), hotel AS MATERIALIZED (
    SELECT id, province, rank, regexp_extract_all(name, '[a-z0-9]+') AS held FROM ${ranked_hotels}
)
SELECT normalized_key,
       row_number() OVER (hits ORDER BY round(rank, 6) DESC, id)::INT AS position,
       id, province, count(*) OVER hits AS n_hits
FROM typed
JOIN hotel ON list_has_all(held, wanted)
WINDOW hits AS (PARTITION BY normalized_key)
QUALIFY position <= 5
