SELECT crawl.*, quote.crawled_at AS priced_at, final_amount_min AS price
FROM (SELECT DISTINCT domain_id, domain_hotel_id, crawled_at FROM listings) crawl
LEFT JOIN ${valid_prices} quote
    ON quote.domain_id = crawl.domain_id AND quote.domain_hotel_id = crawl.domain_hotel_id
    AND epoch_us(quote.crawled_at) - epoch_us(crawl.crawled_at) BETWEEN 0 AND 48 * 3600000000
QUALIFY row_number() OVER (PARTITION BY crawl ORDER BY priced_at, price) = 1
