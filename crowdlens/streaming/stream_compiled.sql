-- Compiled table after the whole feed is streamed: one row per response_id.
-- DuckDB over the survey tables registered as views under their names.
SELECT DISTINCT response_id, QuestionNum, SurveyVersion, ByWho, SurveyAnswer, ActualAnswer, submitted_at, arrived_at
FROM judgments
