-- uses: raw_cells
SELECT table_name, column_name, data_type,
    count(*) FILTER (is_real) AS n_rows,
    n_rows - count(value) AS null_count,
    100.0 * null_count / nullif(n_rows, 0) AS null_percent,
    row_number() OVER (PARTITION BY table_name ORDER BY null_count DESC, column_name)::INT AS null_rank
FROM raw_cells
GROUP BY table_name, column_name, data_type
