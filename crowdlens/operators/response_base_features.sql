-- Per-response base columns from clicks, times and text.
-- DuckDB over the survey tables registered as views under their names.
WITH responses AS (SELECT DISTINCT * FROM judgments)
SELECT response_id,
       CASE WHEN coalesce(regexp_replace(Explanation, '^\s+|\s+$', '', 'g') <> '', false) THEN 1 ELSE 0 END AS IsExp,
       CAST(CASE WHEN coalesce(regexp_replace(Explanation, '^\s+|\s+$', '', 'g') <> '', false) THEN length(Explanation) ELSE 0 END AS INTEGER) AS ExplanationsLen,
       LastClick - FirstClick AS TimeDiff_FCnLC,
       CASE WHEN ClickCount = 1 THEN 1 ELSE 0 END AS IsSingleClick,
       ConfidenceLevel / 100.0 AS ConfidenceLevel_Dec,
       CAST(DecisionTime AS DOUBLE) / nullif(OverallSurveyDT, 0) AS DecisionTimeFract
FROM responses
