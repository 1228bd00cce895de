-- strip_accents agrees with Unicode decomposition on Latin, Greek and Cyrillic text.
SELECT DISTINCT address, translate(lower(strip_accents(address)), e'đð\r\n', 'dd  ') AS folded
FROM listings
WHERE address IS NOT NULL
