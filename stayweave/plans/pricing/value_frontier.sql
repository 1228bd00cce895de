WITH offers AS (
    SELECT domain_id, domain_hotel_id, province_id, final_amount_min, scoreservice
    FROM ${score_listings}
    JOIN ${located_listings} USING (domain_id, domain_hotel_id)
    WHERE final_amount_min > 0 AND scoreservice IS NOT NULL
), points AS (
    SELECT *, final_amount_min AS amount, round(scoreservice, 9) AS service FROM offers
)
SELECT * EXCLUDE (amount, service)
FROM points own
ANTI JOIN points rival
    ON rival.province_id = own.province_id
    AND rival.amount <= own.amount AND rival.service >= own.service
    AND (rival.amount < own.amount OR rival.service > own.service)
