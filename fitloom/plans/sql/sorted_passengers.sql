SELECT passenger_id, fare, name,
       row_number() OVER (ORDER BY fare DESC NULLS LAST, name NULLS LAST, passenger_id) AS sort_position
FROM passengers
