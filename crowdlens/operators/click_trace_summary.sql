-- Clicks rebuilt from the event log per response and agreement flag.
-- DuckDB over the survey tables registered as views under their names.
WITH responses AS (SELECT DISTINCT * FROM judgments),
ev AS (SELECT DISTINCT ON (response_id, click_seq) * FROM click_events),
s AS (SELECT response_id, count(*) AS n_clicks, first(at_ms ORDER BY click_seq) AS first_ms,
             first(at_ms ORDER BY click_seq DESC) AS last_ms, count(DISTINCT element) AS n_elements
      FROM ev GROUP BY response_id)
SELECT r.response_id, coalesce(s.n_clicks, 0) AS n_clicks, s.first_ms, s.last_ms,
       coalesce(s.n_elements, 0) AS n_elements,
       coalesce(coalesce(s.n_clicks, 0) = r.ClickCount AND s.first_ms IS NOT DISTINCT FROM r.FirstClick
                AND s.last_ms IS NOT DISTINCT FROM r.LastClick, false) AS matches
FROM responses r LEFT JOIN s USING (response_id)
