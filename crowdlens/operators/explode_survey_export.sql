-- One row per answered question of the raw survey export.
-- DuckDB over the survey tables registered as views under their names.
WITH x AS (
  SELECT session_id, ByWho, version_text, finished, unnest(answers) AS a,
         generate_subscripts(answers, 1) - 1 AS position
  FROM survey_export)
SELECT session_id, CAST(position AS INTEGER) AS position, ByWho, TRY_CAST(regexp_replace(regexp_replace(regexp_replace(version_text, '^\s+|\s+$', '', 'g'), '^[Vv]', ''), '^\s+|\s+$', '', 'g') AS INTEGER) AS SurveyVersion,
       a.QuestionNum AS QuestionNum,
       CASE WHEN lower(regexp_replace(a.choice, '^\s+|\s+$', '', 'g')) IN ('unionable', 'yes') THEN 1
            WHEN lower(regexp_replace(a.choice, '^\s+|\s+$', '', 'g')) IN ('not unionable', 'no') THEN 0 END AS vote,
       TRY_CAST(regexp_replace(a.confidence, '^\s+|\s+$', '', 'g') AS INTEGER) AS ConfidenceLevel,
       CAST(round(TRY_CAST(regexp_replace(a.seconds, '^\s+|\s+$', '', 'g') AS DECIMAL(38, 12)) * 1000) AS BIGINT) AS DecisionTime,
       TRY_CAST(regexp_replace(a.clicks, '^\s+|\s+$', '', 'g') AS INTEGER) AS ClickCount,
       a.explanation AS Explanation, finished
FROM x
