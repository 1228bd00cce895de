SELECT request_id, id, hotel.final_amount_min AS shown_price, quote.final_amount_min AS live_price,
       crawled_at
FROM ${shown_hotels}
JOIN ${consolidated_hotels} hotel USING (id)
LEFT JOIN ${valid_prices} quote
    ON quote.domain_id = hotel.domain_id AND quote.domain_hotel_id = hotel.domain_hotel_id
    AND crawled_at <= requested_at
QUALIFY row_number() OVER (PARTITION BY request_id, id ORDER BY crawled_at DESC, live_price) = 1
