-- First non-blank Browser and OS per question in response order.
-- DuckDB over the survey tables registered as views under their names.
WITH responses AS (SELECT DISTINCT * FROM judgments)
SELECT SurveyVersion, QuestionNum, coalesce(first(Browser ORDER BY submitted_at, response_id) FILTER (WHERE Browser IS NOT NULL AND regexp_replace(Browser, '^\s+|\s+$', '', 'g') <> ''), '') AS Browser, coalesce(first(OS ORDER BY submitted_at, response_id) FILTER (WHERE OS IS NOT NULL AND regexp_replace(OS, '^\s+|\s+$', '', 'g') <> ''), '') AS OS
FROM responses WHERE SurveyVersion IS NOT NULL AND QuestionNum IS NOT NULL GROUP BY SurveyVersion, QuestionNum
