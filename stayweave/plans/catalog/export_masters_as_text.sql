-- Writing the feed and reading it back changes nothing.
SELECT * FROM ${text_or_zero}
