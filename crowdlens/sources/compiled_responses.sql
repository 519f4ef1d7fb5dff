-- Compiled responses: one row per delivered response.
-- DuckDB over the survey tables registered as views under their names.
SELECT DISTINCT response_id, QuestionNum, SurveyVersion, ByWho, SurveyAnswer, ActualAnswer, ConfidenceLevel,
       DecisionTime, OverallSurveyDT, ClickCount, FirstClick, LastClick, Explanation, Browser, OS,
       Santos, Starnie, D3L, submitted_at, arrived_at
FROM judgments
