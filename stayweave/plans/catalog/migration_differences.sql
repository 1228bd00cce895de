SELECT id, if(hotel.price IS NULL, 'removed', 'changed') AS change,
       if(hotel.price IS NULL, [], ['price']) AS changed_columns,
       legacy.price AS old_price, hotel.price AS new_price
FROM ${build_catalog_literal} legacy
LEFT JOIN ${build_catalog} hotel USING (id)
WHERE legacy.price IS DISTINCT FROM hotel.price
