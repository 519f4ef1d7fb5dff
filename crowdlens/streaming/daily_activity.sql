-- Responses and distinct raters per UTC submission day, counting a response
-- only if it arrived at most one day after its day ended.
-- DuckDB over the survey tables registered as views under their names.
WITH responses AS (SELECT DISTINCT response_id, ByWho, submitted_at, arrived_at FROM judgments),
counted AS (
  SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS day, ByWho FROM responses
  WHERE timezone('UTC', arrived_at) <= CAST(CAST(timezone('UTC', submitted_at) AS DATE) AS TIMESTAMP) + INTERVAL 2 DAY)
SELECT day, CAST(count(*) AS BIGINT) AS n_responses, CAST(count(DISTINCT ByWho) AS BIGINT) AS n_raters
FROM counted GROUP BY day
