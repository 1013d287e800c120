WITH fields AS MATERIALIZED (
    SELECT file_id, line_no, [trim(field, E' \t\r') FOR field IN string_split(line, ',')] AS f
    FROM admission_lines
    WHERE line_no > 1
      AND regexp_full_match(array_to_string(f, ','), '(\d{1,9},){4}(\d+(\.\d+)?,){3}\d{1,9},\d+(\.\d+)?')
)
SELECT file_id, line_no, f[1]::INT AS serial_no, f[2]::INT AS gre_score, f[3]::INT AS toefl_score,
       f[4]::INT AS university_rating, f[5]::DOUBLE AS sop, f[6]::DOUBLE AS lor, f[7]::DOUBLE AS cgpa,
       f[8]::INT AS research, f[9]::DOUBLE AS chance_of_admit
FROM fields
