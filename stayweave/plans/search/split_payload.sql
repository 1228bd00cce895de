SELECT 'ranking' AS half, province, id, rank FROM ${ranked_hotels}
UNION ALL BY NAME
SELECT 'payload' AS half, * FROM ${conform_record}
