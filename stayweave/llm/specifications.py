"""Reference DuckDB SQL that defines the expected results of corpus queries over a ``documents`` view."""

from string import ascii_lowercase, ascii_uppercase

_TOKENIZED_DOCUMENTS_SQL = r"""(
    SELECT doc_id, text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""

REPEATED_WINDOWS_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM {_TOKENIZED_DOCUMENTS_SQL}
), windows AS (
    SELECT *, if(count(*) OVER fifty = 50, md5(string_agg(word, ' ') OVER fifty), NULL) AS passage
    FROM words
    WINDOW fifty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents
LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place,
           translate(unnest(words), '{ascii_uppercase}', '{ascii_lowercase}') AS word
    FROM {_TOKENIZED_DOCUMENTS_SQL}
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM words
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)
), held AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM held a
    JOIN held b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY source, target, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS source FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links USING (source)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(source) AS component_id, doc_id = component_id AS kept
FROM reached
LEFT JOIN (SELECT DISTINCT doc_id, size FROM held) USING (doc_id)
GROUP BY doc_id, size
"""
