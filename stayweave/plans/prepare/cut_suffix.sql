WITH folded AS (
    SELECT DISTINCT address, translate(lower(strip_accents(address)), e'\r\n', '  ') AS text
    FROM listings
    WHERE address IS NOT NULL
), bare AS (
    SELECT address, regexp_replace(
        replace(replace(text, 'hanoi', 'ha noi'), 'h chi minh', 'ho chi minh'),
        'tinh | province|thanh pho | district|khu vuc tp\. |city| municipality|s1-1516 |tp.|[0-9]',
        '', 'g'
    ) AS text
    FROM folded
), standard AS (
    SELECT address, replace(translate(replace(text, ' -', ''), 'đð', 'dd'), '.', ', ') AS text
    FROM bare
), domestic AS (
    SELECT address,
           if(contains(text, ', viet'), regexp_extract(text, '(.*), viet', 1), text) AS text
    FROM standard
)
SELECT address, CASE
    WHEN contains(text, ', xa trang bom') OR contains(text, ', xa tam phuoc')
        THEN regexp_extract(text, '(.*), xa', 1)
    WHEN contains(text, ', phum banteai dek') THEN regexp_extract(text, '(.*), phum banteai dek', 1)
    ELSE text
END AS stem
FROM domestic
