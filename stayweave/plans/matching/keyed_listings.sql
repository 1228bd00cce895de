WITH hotels AS ${located_listings}
SELECT * FROM ${match_keys}
