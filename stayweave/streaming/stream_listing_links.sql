-- Once all crawls have arrived, the stream's links are those of the batch job.
SELECT * FROM ${match_listings_to_masters}
