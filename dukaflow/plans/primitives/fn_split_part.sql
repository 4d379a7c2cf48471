-- Model and record parts of a return reference.
SELECT id AS return_line_id, split_part(ref, ',', 1) AS model, split_part(ref, ',', 2) AS record FROM return_line
