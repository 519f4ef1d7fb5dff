-- Categorical or numeric kind of each candidate judgments column.
-- DuckDB over the survey tables registered as views under their names.
WITH responses AS (SELECT DISTINCT * FROM judgments)
  SELECT 'SurveyAnswer' AS column_name, count(DISTINCT SurveyAnswer) AS n_distinct, 'categorical' AS kind FROM responses
UNION ALL
  SELECT 'ConfidenceLevel' AS column_name, count(DISTINCT ConfidenceLevel) AS n_distinct, CASE WHEN count(*) FILTER (WHERE ConfidenceLevel IS NULL) = 0 AND count(DISTINCT ConfidenceLevel) <= 10 THEN 'categorical' ELSE 'numeric' END AS kind FROM responses
UNION ALL
  SELECT 'DecisionTime' AS column_name, count(DISTINCT DecisionTime) AS n_distinct, CASE WHEN count(*) FILTER (WHERE DecisionTime IS NULL) = 0 AND count(DISTINCT DecisionTime) <= 10 THEN 'categorical' ELSE 'numeric' END AS kind FROM responses
UNION ALL
  SELECT 'OverallSurveyDT' AS column_name, count(DISTINCT OverallSurveyDT) AS n_distinct, CASE WHEN count(*) FILTER (WHERE OverallSurveyDT IS NULL) = 0 AND count(DISTINCT OverallSurveyDT) <= 10 THEN 'categorical' ELSE 'numeric' END AS kind FROM responses
UNION ALL
  SELECT 'ClickCount' AS column_name, count(DISTINCT ClickCount) AS n_distinct, CASE WHEN count(*) FILTER (WHERE ClickCount IS NULL) = 0 AND count(DISTINCT ClickCount) <= 10 THEN 'categorical' ELSE 'numeric' END AS kind FROM responses
UNION ALL
  SELECT 'FirstClick' AS column_name, count(DISTINCT FirstClick) AS n_distinct, CASE WHEN count(*) FILTER (WHERE FirstClick IS NULL) = 0 AND count(DISTINCT FirstClick) <= 10 THEN 'categorical' ELSE 'numeric' END AS kind FROM responses
UNION ALL
  SELECT 'LastClick' AS column_name, count(DISTINCT LastClick) AS n_distinct, CASE WHEN count(*) FILTER (WHERE LastClick IS NULL) = 0 AND count(DISTINCT LastClick) <= 10 THEN 'categorical' ELSE 'numeric' END AS kind FROM responses
UNION ALL
  SELECT 'Explanation' AS column_name, count(DISTINCT Explanation) AS n_distinct, 'categorical' AS kind FROM responses
UNION ALL
  SELECT 'Browser' AS column_name, count(DISTINCT Browser) AS n_distinct, 'categorical' AS kind FROM responses
UNION ALL
  SELECT 'OS' AS column_name, count(DISTINCT OS) AS n_distinct, 'categorical' AS kind FROM responses
UNION ALL
  SELECT 'Santos' AS column_name, count(DISTINCT Santos) AS n_distinct, 'numeric' AS kind FROM responses
UNION ALL
  SELECT 'Starnie' AS column_name, count(DISTINCT Starnie) AS n_distinct, 'numeric' AS kind FROM responses
UNION ALL
  SELECT 'D3L' AS column_name, count(DISTINCT D3L) AS n_distinct, 'numeric' AS kind FROM responses
