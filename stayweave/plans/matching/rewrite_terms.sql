SELECT name, translate(lower(strip_accents(name)), e'\r\n', '  ')
    .replace('khach san', 'hotel')
    .replace('nha nghi', 'mini hotel')
    .replace('nha dan', 'home stay')
    .translate('đð', 'dd') AS standard_name
FROM (SELECT name FROM listings UNION SELECT name FROM masters)
WHERE name IS NOT NULL
