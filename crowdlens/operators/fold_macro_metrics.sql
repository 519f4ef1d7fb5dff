-- Fold-macro figures of the single-vote predictor.
-- DuckDB over the survey tables registered as views under their names.
WITH responses AS (SELECT DISTINCT * FROM judgments),
labels AS (SELECT *, CASE WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END AS vote01, CASE WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END AS gold01 FROM responses),
labelled AS (SELECT * FROM labels WHERE gold01 IS NOT NULL),
single AS (SELECT SurveyVersion, coalesce(vote01, 0) AS label, gold01 AS y FROM labelled),
counts AS (
  SELECT 'overall' AS scope, CAST(NULL AS INTEGER) AS version, count(*) FILTER (WHERE label = 1 AND y = 1) AS TP, count(*) FILTER (WHERE label = 1 AND y = 0) AS FP, count(*) FILTER (WHERE label = 0 AND y = 0) AS TN, count(*) FILTER (WHERE label = 0 AND y = 1) AS FN FROM single
  UNION ALL
  SELECT 'version', CAST(SurveyVersion AS INTEGER), count(*) FILTER (WHERE label = 1 AND y = 1) AS TP, count(*) FILTER (WHERE label = 1 AND y = 0) AS FP, count(*) FILTER (WHERE label = 0 AND y = 0) AS TN, count(*) FILTER (WHERE label = 0 AND y = 1) AS FN FROM single WHERE SurveyVersion IS NOT NULL GROUP BY SurveyVersion),
per AS (
  SELECT scope, version, 'accuracy' AS metric, CAST(CASE WHEN ((CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE))) = 0 THEN 0.0 ELSE (CAST(TP AS DOUBLE) + CAST(TN AS DOUBLE)) / ((CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE))) END AS DOUBLE) AS value FROM counts
UNION ALL
  SELECT scope, version, 'balanced_accuracy' AS metric, CAST(CASE WHEN (CAST((CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE)) > 0 AS DOUBLE) + CAST((CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE)) > 0 AS DOUBLE)) = 0 THEN 0.0 ELSE ((CASE WHEN (CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE)) = 0 THEN 0.0 ELSE (CAST(TP AS DOUBLE)) / (CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE)) END) * CAST((CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE)) > 0 AS DOUBLE) + (CASE WHEN (CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE)) = 0 THEN 0.0 ELSE (CAST(TN AS DOUBLE)) / (CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE)) END) * CAST((CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE)) > 0 AS DOUBLE)) / (CAST((CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE)) > 0 AS DOUBLE) + CAST((CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE)) > 0 AS DOUBLE)) END AS DOUBLE) AS value FROM counts
UNION ALL
  SELECT scope, version, 'f1_macro' AS metric, CAST(CASE WHEN (CAST((CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE) + CAST(FP AS DOUBLE)) > 0 AS DOUBLE) + CAST((CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(FN AS DOUBLE)) > 0 AS DOUBLE)) = 0 THEN 0.0 ELSE ((CASE WHEN (2 * CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(FN AS DOUBLE)) = 0 THEN 0.0 ELSE (2 * CAST(TP AS DOUBLE)) / (2 * CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(FN AS DOUBLE)) END) * CAST((CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE) + CAST(FP AS DOUBLE)) > 0 AS DOUBLE) + (CASE WHEN (2 * CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE) + CAST(FP AS DOUBLE)) = 0 THEN 0.0 ELSE (2 * CAST(TN AS DOUBLE)) / (2 * CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE) + CAST(FP AS DOUBLE)) END) * CAST((CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(FN AS DOUBLE)) > 0 AS DOUBLE)) / (CAST((CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE) + CAST(FP AS DOUBLE)) > 0 AS DOUBLE) + CAST((CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(FN AS DOUBLE)) > 0 AS DOUBLE)) END AS DOUBLE) AS value FROM counts
UNION ALL
  SELECT scope, version, 'mcc' AS metric, CAST(CASE WHEN sqrt((CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE)) * (CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE)) * (CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE)) * (CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE))) = 0 THEN 0.0 ELSE (CAST(TP AS DOUBLE) * CAST(TN AS DOUBLE) - CAST(FP AS DOUBLE) * CAST(FN AS DOUBLE)) / sqrt((CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE)) * (CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE)) * (CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE)) * (CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE))) END AS DOUBLE) AS value FROM counts)
SELECT metric, avg(round(value, 4)) AS value FROM per WHERE scope = 'version' GROUP BY metric
UNION ALL
SELECT 'TP', CAST(sum(TP) AS DOUBLE) FROM counts WHERE scope = 'version'
UNION ALL
SELECT 'FP', CAST(sum(FP) AS DOUBLE) FROM counts WHERE scope = 'version'
UNION ALL
SELECT 'TN', CAST(sum(TN) AS DOUBLE) FROM counts WHERE scope = 'version'
UNION ALL
SELECT 'FN', CAST(sum(FN) AS DOUBLE) FROM counts WHERE scope = 'version'
