WITH counts AS (
    SELECT count(area_id) AS area_id, count(country) AS country, count(COLUMNS('timestamp')),
           count(nullif(COLUMNS('itude|load|price|solar|wind')::VARCHAR, 'nan')), count(*) AS n_rows
    FROM power_readings
), layout AS (
    SELECT column_name, row_number() OVER ()::INT AS column_no,
           replace(lower(split_part(column_type, ' ', 1)), 'varchar', 'string') AS data_type
    FROM (DESCRIBE power_readings)
)
SELECT column_name, column_no, data_type, n_rows, n_rows - n_present AS n_missing, n_present
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE n_rows) INTO NAME column_name VALUE n_present) JOIN layout USING (column_name)
