WITH points AS (
    SELECT id, province, name, [star_number, overall_score, log2(replace(price, ',', '')::DOUBLE)] AS point
    FROM ${ranked_hotels}
    WHERE star_number BETWEEN 1 AND 5 AND overall_score > 0 AND overall_score <= 10
), pairs AS (
    SELECT hotel.id, other.id AS similar_id, list_distance(hotel.point, other.point) AS distance
    FROM points hotel
    JOIN points other ON hotel.province = other.province AND hotel.name <> other.name
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY round(distance, 6), similar_id))::INT AS position,
       similar_id, distance
FROM pairs
QUALIFY position <= 5
