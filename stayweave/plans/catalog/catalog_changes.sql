WITH earlier AS (SELECT * REPLACE (round(rank, 6) AS rank) FROM ${early_catalog}),
     later AS (SELECT * REPLACE (round(rank, 6) AS rank) FROM ${build_catalog})
SELECT id,
       CASE WHEN earlier.id IS NULL THEN 'added' WHEN later.id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       list_filter([
           if(earlier.address IS DISTINCT FROM later.address, 'address', NULL),
           if(earlier.checkin_time IS DISTINCT FROM later.checkin_time, 'checkin_time', NULL),
           if(earlier.checkout_time IS DISTINCT FROM later.checkout_time, 'checkout_time', NULL),
           if(earlier.name IS DISTINCT FROM later.name, 'name', NULL),
           if(earlier.overall_score IS DISTINCT FROM later.overall_score, 'overall_score', NULL),
           if(earlier.price IS DISTINCT FROM later.price, 'price', NULL),
           if(earlier.provider IS DISTINCT FROM later.provider, 'provider', NULL),
           if(earlier.province IS DISTINCT FROM later.province, 'province', NULL),
           if(earlier.rank IS DISTINCT FROM later.rank, 'rank', NULL),
           if(earlier.review IS DISTINCT FROM later.review, 'review', NULL),
           if(earlier.star_number IS DISTINCT FROM later.star_number, 'star_number', NULL),
           if(earlier.suggest IS DISTINCT FROM later.suggest, 'suggest', NULL)
       ], lambda field: field IS NOT NULL AND earlier.id = later.id) AS changed_columns,
       earlier.price AS old_price, later.price AS new_price
FROM earlier
FULL JOIN later USING (id)
WHERE earlier IS DISTINCT FROM later
