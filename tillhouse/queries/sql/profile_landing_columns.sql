SELECT loaded_at, column_name, count(*) AS line_count, count(*) - count(raw) AS null_count,
       count(*) FILTER (trim(raw, ' ') = '') AS blank_count, count(*) FILTER (trim(raw, ' ') <> raw) AS padded_count,
       count(DISTINCT trim(raw, ' ')) AS distinct_count, max(length(trim(raw, ' ')))::INT AS max_length
FROM landing_sales UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (line_id, loaded_at))))
GROUP BY ALL
