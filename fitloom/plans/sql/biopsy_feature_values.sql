-- One row per biopsy and feature that has a value.
SELECT * FROM biopsies UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (biopsy_id, diagnosis))))
