-- Per submission day: rows, late rows and largest arrival lag.
-- DuckDB over the survey tables registered as views under their names.
WITH responses AS (SELECT DISTINCT * FROM judgments)
SELECT (DATE '1970-01-01' + CAST(floor(epoch_us(submitted_at) / 86400000000) AS INTEGER)) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(arrived_at) >
                        (floor(epoch_us(submitted_at) / 86400000000) + 2) * 86400000000) AS n_late,
       max(epoch_us(arrived_at) - epoch_us(submitted_at)) / 3600000000.0 AS max_lag_hours
FROM responses GROUP BY day
