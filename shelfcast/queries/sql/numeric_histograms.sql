-- uses: measure_values
WITH bins AS (
    SELECT column_name, min(value) AS low, max(value) - min(value) AS span, unnest(range(20))::INT AS bin
    FROM measure_values GROUP BY column_name
)
SELECT column_name, bin, low + span * bin / 20 AS bin_low, low + span * (bin + 1) / 20 AS bin_high,
    count(*) FILTER ((value - low) * 20 >= span * bin AND ((value - low) * 20 < span * (bin + 1) OR bin = 19)) AS n_values
FROM bins JOIN measure_values USING (column_name)
GROUP BY ALL
