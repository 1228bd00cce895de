SELECT DISTINCT segment, regexp_replace(CASE
    WHEN regexp_matches(segment, '\((tinh|va vung lan can|va vung phu can|)\)')
        THEN regexp_extract(segment, '(.*)\(', 1)
    WHEN contains(segment, '(') THEN regexp_extract(string_split(segment, '(')[-1], '(.*)\)', 1)
    ELSE segment
END, '^[\x00- ]+|[\x00- ]+\z', '', 'g') AS place
FROM ${last_segment}
