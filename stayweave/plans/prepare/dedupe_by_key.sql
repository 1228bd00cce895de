SELECT *
FROM ${require_not_null}
QUALIFY row_number() OVER (
    PARTITION BY domain_id, domain_hotel_id
    ORDER BY crawled_at DESC, id, name, address, star_number, overall_score,
             checkin_time, checkout_time
) = 1
