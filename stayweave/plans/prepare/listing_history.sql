WITH crawls AS (
    SELECT *
    FROM listings
    QUALIFY row_number() OVER (
        PARTITION BY domain_id, domain_hotel_id, crawled_at ORDER BY id, name, address, star_number
    ) = 1
), marked AS (
    SELECT *,
           (name, address, star_number) IS DISTINCT FROM lag((name, address, star_number))
               OVER (PARTITION BY domain_id, domain_hotel_id ORDER BY crawled_at) AS is_start
    FROM crawls
), numbered AS (
    SELECT *, sum(is_start::INT)
        OVER (PARTITION BY domain_id, domain_hotel_id ORDER BY crawled_at)::INT AS version
    FROM marked
)
SELECT domain_id, domain_hotel_id, version, name, address, star_number,
       min(crawled_at) AS valid_from,
       lead(min(crawled_at))
           OVER (PARTITION BY domain_id, domain_hotel_id ORDER BY version) AS valid_to,
       count(*) AS n_crawls
FROM numbered
GROUP BY domain_id, domain_hotel_id, version, name, address, star_number
