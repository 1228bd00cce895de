-- Every request gets the answer that the batch job gives it.
SELECT * FROM ${search_batch}
