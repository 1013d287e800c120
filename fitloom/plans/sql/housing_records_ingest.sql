WITH body AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS place,
           regexp_extract_all(line, '[^ \t\r]+') AS tokens
    FROM housing_lines
    WHERE line_no > 22 AND len(tokens) > 0
), pairs AS MATERIALIZED (
    SELECT a.file_id, (b.place // 2)::INT AS record_no, a.tokens || b.tokens AS numbers
    FROM body a JOIN body b ON a.file_id = b.file_id AND a.place + 1 = b.place
    WHERE a.place % 2 = 1 AND len(a.tokens) = 11 AND len(b.tokens) = 3
      AND list_bool_and([regexp_full_match(token, '-?\d+(\.\d+)?') FOR token IN numbers])
)
SELECT file_id, record_no, numbers[1:13]::DOUBLE[] AS features, numbers[14]::DOUBLE AS price
FROM pairs
