WITH worded AS (
    SELECT name, list_filter(words, lambda word, i: list_position(words, word) = i) AS words
    FROM (SELECT name, regexp_extract_all(standard_name, '\pL+') AS words FROM ${rewrite_terms})
), pairs AS (
    SELECT master_id, master.words AS known, listing.words AS listed
    FROM ${verdicts}
    JOIN ${dedupe_by_key} crawl USING (domain_id, domain_hotel_id)
    JOIN masters ON masters.id = master_id
    JOIN worded master ON master.name = masters.name
    JOIN worded listing ON listing.name = crawl.name
    WHERE is_match AND len(list_intersect(master.words, listing.words)) >= 2
), cases AS (
    SELECT 'noise' AS kind, phrase, if(phrase IN known, NULL, '') AS replacement, master_id
    FROM (SELECT *, unnest(listed) AS phrase FROM pairs)
    UNION
    SELECT 'synonym', array_to_string([word FOR word IN listed IF word NOT IN known], ' '),
           nullif(array_to_string([word FOR word IN known IF word NOT IN listed], ' '), ''), master_id
    FROM pairs
), counted AS (
    SELECT *, count(DISTINCT master_id) OVER (PARTITION BY kind, phrase) AS n_occasions FROM cases
)
SELECT kind, phrase, replacement, count(*) AS n_hotels, n_hotels / max(n_occasions) AS confidence
FROM counted
WHERE phrase <> '' AND replacement IS NOT NULL
GROUP BY kind, phrase, replacement
HAVING n_hotels >= 3 AND confidence >= 0.5
QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY kind DESC, n_hotels DESC, replacement) = 1
    AND NOT list_has_any(string_split(phrase, ' '), ['hotel', 'mini', 'home', 'stay'])
    AND NOT regexp_matches(replacement, 'khach san|nha nghi|nha dan')
