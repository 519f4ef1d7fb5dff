-- Median algorithm scores per question.
-- DuckDB over the survey tables registered as views under their names.
WITH responses AS (SELECT DISTINCT * FROM judgments)
SELECT SurveyVersion, QuestionNum, median(Santos) AS Santos, median(Starnie) AS Starnie, median(D3L) AS D3L,
       count(*) AS n_rows
FROM responses WHERE SurveyVersion IS NOT NULL AND QuestionNum IS NOT NULL GROUP BY SurveyVersion, QuestionNum
