-- Final answer of each rater per question.
-- DuckDB over the survey tables registered as views under their names.
WITH responses AS (SELECT DISTINCT * FROM judgments),
r AS (SELECT *, row_number() OVER (PARTITION BY ByWho, SurveyVersion, QuestionNum
                                   ORDER BY submitted_at DESC NULLS LAST, response_id DESC) AS rn
      FROM responses WHERE ByWho IS NOT NULL AND SurveyVersion IS NOT NULL AND QuestionNum IS NOT NULL)
SELECT ByWho, SurveyVersion, QuestionNum, response_id, SurveyAnswer, ActualAnswer, ConfidenceLevel, DecisionTime,
       submitted_at
FROM r WHERE rn = 1
