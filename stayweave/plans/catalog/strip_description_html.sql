SELECT id, display_text AS description
FROM masters
JOIN ${strip_html} stripped ON masters.description IS NOT DISTINCT FROM stripped.description
