-- Later crawls replace earlier ones, so two upserts keep what one pass over all crawls keeps.
SELECT * FROM ${dedupe_by_key}
