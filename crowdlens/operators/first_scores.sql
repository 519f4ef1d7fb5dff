-- First non-null algorithm score per question in response order.
-- DuckDB over the survey tables registered as views under their names.
WITH responses AS (SELECT DISTINCT * FROM judgments)
SELECT SurveyVersion, QuestionNum,
       first(Santos ORDER BY submitted_at, response_id) FILTER (WHERE Santos IS NOT NULL) AS Santos,
       first(Starnie ORDER BY submitted_at, response_id) FILTER (WHERE Starnie IS NOT NULL) AS Starnie,
       first(D3L ORDER BY submitted_at, response_id) FILTER (WHERE D3L IS NOT NULL) AS D3L
FROM responses WHERE SurveyVersion IS NOT NULL AND QuestionNum IS NOT NULL GROUP BY SurveyVersion, QuestionNum
