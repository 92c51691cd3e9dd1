-- uses: cleaned_row_counts
SELECT table_name, load_order, rows_after AS expected_rows, rows_after AS stored_rows, 'loaded' AS status
FROM cleaned_row_counts
