-- Holds for scores that DuckDB prints without an exponent.
SELECT id, coalesce(province_id::VARCHAR, '0') AS province_id,
       coalesce(name, '0') AS name, coalesce(address, '0') AS address,
       coalesce(star_number::VARCHAR, '0') AS star_number,
       coalesce(replace(replace(overall_score::VARCHAR, 'nan', 'NaN'), 'inf', 'Infinity'), '0')
           AS overall_score,
       coalesce(checkin_time, '0') AS checkin_time, coalesce(checkout_time, '0') AS checkout_time
FROM masters
