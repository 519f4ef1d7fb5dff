-- Click events of pages whose response never arrived.
-- DuckDB over the survey tables registered as views under their names.
SELECT response_id, count(*) AS n_events, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM click_events WHERE response_id NOT IN (SELECT response_id FROM judgments WHERE response_id IS NOT NULL)
GROUP BY response_id
