-- uses: raw_cells
SELECT table_name, column_name,
    sum(copies)::BIGINT AS n_values,
    count(value) AS n_distinct,
    first(value ORDER BY copies DESC, value) AS top_value,
    max(copies) AS top_count
FROM (SELECT table_name, column_name, value, count(value) AS copies FROM raw_cells WHERE data_type = 'string' GROUP BY ALL)
GROUP BY ALL
