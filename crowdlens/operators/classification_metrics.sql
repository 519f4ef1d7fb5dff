-- Rate metrics of the crowd-majority predictor in long form.
-- DuckDB over the survey tables registered as views under their names.
WITH responses AS (SELECT DISTINCT * FROM judgments),
labels AS (SELECT *, CASE WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END AS vote01, CASE WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END AS gold01 FROM responses),
labelled AS (SELECT * FROM labels WHERE gold01 IS NOT NULL),
majority AS (
  SELECT SurveyVersion, QuestionNum, count(*) AS n_responses,
         count(*) FILTER (WHERE vote01 = 1) AS n_yes,
         CASE WHEN count(*) FILTER (WHERE gold01 = 1) > count(*) FILTER (WHERE gold01 = 0) THEN 1 ELSE 0 END AS y,
         CASE WHEN 2 * count(*) FILTER (WHERE vote01 = 1) > count(*) THEN 1 ELSE 0 END AS label
  FROM labels WHERE SurveyVersion IS NOT NULL AND QuestionNum IS NOT NULL GROUP BY SurveyVersion, QuestionNum
  HAVING count(gold01) > 0),
counts AS (
  SELECT 'overall' AS scope, CAST(NULL AS INTEGER) AS version, count(*) FILTER (WHERE label = 1 AND y = 1) AS TP, count(*) FILTER (WHERE label = 1 AND y = 0) AS FP, count(*) FILTER (WHERE label = 0 AND y = 0) AS TN, count(*) FILTER (WHERE label = 0 AND y = 1) AS FN FROM majority
  UNION ALL
  SELECT 'version', CAST(SurveyVersion AS INTEGER), count(*) FILTER (WHERE label = 1 AND y = 1) AS TP, count(*) FILTER (WHERE label = 1 AND y = 0) AS FP, count(*) FILTER (WHERE label = 0 AND y = 0) AS TN, count(*) FILTER (WHERE label = 0 AND y = 1) AS FN FROM majority WHERE SurveyVersion IS NOT NULL GROUP BY SurveyVersion)
  SELECT scope, version, 'accuracy' AS metric, CAST(CASE WHEN ((CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE))) = 0 THEN 0.0 ELSE (CAST(TP AS DOUBLE) + CAST(TN AS DOUBLE)) / ((CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE))) END AS DOUBLE) AS value FROM counts
UNION ALL
  SELECT scope, version, 'balanced_accuracy' AS metric, CAST(CASE WHEN (CAST((CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE)) > 0 AS DOUBLE) + CAST((CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE)) > 0 AS DOUBLE)) = 0 THEN 0.0 ELSE ((CASE WHEN (CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE)) = 0 THEN 0.0 ELSE (CAST(TP AS DOUBLE)) / (CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE)) END) * CAST((CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE)) > 0 AS DOUBLE) + (CASE WHEN (CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE)) = 0 THEN 0.0 ELSE (CAST(TN AS DOUBLE)) / (CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE)) END) * CAST((CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE)) > 0 AS DOUBLE)) / (CAST((CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE)) > 0 AS DOUBLE) + CAST((CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE)) > 0 AS DOUBLE)) END AS DOUBLE) AS value FROM counts
UNION ALL
  SELECT scope, version, 'precision_macro' AS metric, CAST(CASE WHEN (CAST((CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE) + CAST(FP AS DOUBLE)) > 0 AS DOUBLE) + CAST((CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(FN AS DOUBLE)) > 0 AS DOUBLE)) = 0 THEN 0.0 ELSE ((CASE WHEN (CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE)) = 0 THEN 0.0 ELSE (CAST(TP AS DOUBLE)) / (CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE)) END) * CAST((CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE) + CAST(FP AS DOUBLE)) > 0 AS DOUBLE) + (CASE WHEN (CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE)) = 0 THEN 0.0 ELSE (CAST(TN AS DOUBLE)) / (CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE)) END) * CAST((CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(FN AS DOUBLE)) > 0 AS DOUBLE)) / (CAST((CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE) + CAST(FP AS DOUBLE)) > 0 AS DOUBLE) + CAST((CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(FN AS DOUBLE)) > 0 AS DOUBLE)) END AS DOUBLE) AS value FROM counts
UNION ALL
  SELECT scope, version, 'recall_macro' AS metric, CAST(CASE WHEN (CAST((CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE) + CAST(FP AS DOUBLE)) > 0 AS DOUBLE) + CAST((CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(FN AS DOUBLE)) > 0 AS DOUBLE)) = 0 THEN 0.0 ELSE ((CASE WHEN (CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE)) = 0 THEN 0.0 ELSE (CAST(TP AS DOUBLE)) / (CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE)) END) * CAST((CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE) + CAST(FP AS DOUBLE)) > 0 AS DOUBLE) + (CASE WHEN (CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE)) = 0 THEN 0.0 ELSE (CAST(TN AS DOUBLE)) / (CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE)) END) * CAST((CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(FN AS DOUBLE)) > 0 AS DOUBLE)) / (CAST((CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE) + CAST(FP AS DOUBLE)) > 0 AS DOUBLE) + CAST((CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(FN AS DOUBLE)) > 0 AS DOUBLE)) END AS DOUBLE) AS value FROM counts
UNION ALL
  SELECT scope, version, 'f1_macro' AS metric, CAST(CASE WHEN (CAST((CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE) + CAST(FP AS DOUBLE)) > 0 AS DOUBLE) + CAST((CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(FN AS DOUBLE)) > 0 AS DOUBLE)) = 0 THEN 0.0 ELSE ((CASE WHEN (2 * CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(FN AS DOUBLE)) = 0 THEN 0.0 ELSE (2 * CAST(TP AS DOUBLE)) / (2 * CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(FN AS DOUBLE)) END) * CAST((CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE) + CAST(FP AS DOUBLE)) > 0 AS DOUBLE) + (CASE WHEN (2 * CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE) + CAST(FP AS DOUBLE)) = 0 THEN 0.0 ELSE (2 * CAST(TN AS DOUBLE)) / (2 * CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE) + CAST(FP AS DOUBLE)) END) * CAST((CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(FN AS DOUBLE)) > 0 AS DOUBLE)) / (CAST((CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE) + CAST(FP AS DOUBLE)) > 0 AS DOUBLE) + CAST((CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(FN AS DOUBLE)) > 0 AS DOUBLE)) END AS DOUBLE) AS value FROM counts
UNION ALL
  SELECT scope, version, 'precision_micro' AS metric, CAST(CASE WHEN ((CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE))) = 0 THEN 0.0 ELSE (CAST(TP AS DOUBLE) + CAST(TN AS DOUBLE)) / ((CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE))) END AS DOUBLE) AS value FROM counts
UNION ALL
  SELECT scope, version, 'recall_micro' AS metric, CAST(CASE WHEN ((CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE))) = 0 THEN 0.0 ELSE (CAST(TP AS DOUBLE) + CAST(TN AS DOUBLE)) / ((CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE))) END AS DOUBLE) AS value FROM counts
UNION ALL
  SELECT scope, version, 'f1_micro' AS metric, CAST(CASE WHEN ((CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE))) = 0 THEN 0.0 ELSE (CAST(TP AS DOUBLE) + CAST(TN AS DOUBLE)) / ((CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE))) END AS DOUBLE) AS value FROM counts
UNION ALL
  SELECT scope, version, 'precision_weighted' AS metric, CAST(CASE WHEN ((CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE))) = 0 THEN 0.0 ELSE ((CASE WHEN (CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE)) = 0 THEN 0.0 ELSE (CAST(TP AS DOUBLE)) / (CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE)) END) * (CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE)) + (CASE WHEN (CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE)) = 0 THEN 0.0 ELSE (CAST(TN AS DOUBLE)) / (CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE)) END) * (CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE))) / ((CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE))) END AS DOUBLE) AS value FROM counts
UNION ALL
  SELECT scope, version, 'recall_weighted' AS metric, CAST(CASE WHEN ((CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE))) = 0 THEN 0.0 ELSE ((CASE WHEN (CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE)) = 0 THEN 0.0 ELSE (CAST(TP AS DOUBLE)) / (CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE)) END) * (CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE)) + (CASE WHEN (CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE)) = 0 THEN 0.0 ELSE (CAST(TN AS DOUBLE)) / (CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE)) END) * (CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE))) / ((CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE))) END AS DOUBLE) AS value FROM counts
UNION ALL
  SELECT scope, version, 'f1_weighted' AS metric, CAST(CASE WHEN ((CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE))) = 0 THEN 0.0 ELSE ((CASE WHEN (2 * CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(FN AS DOUBLE)) = 0 THEN 0.0 ELSE (2 * CAST(TP AS DOUBLE)) / (2 * CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(FN AS DOUBLE)) END) * (CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE)) + (CASE WHEN (2 * CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE) + CAST(FP AS DOUBLE)) = 0 THEN 0.0 ELSE (2 * CAST(TN AS DOUBLE)) / (2 * CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE) + CAST(FP AS DOUBLE)) END) * (CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE))) / ((CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE))) END AS DOUBLE) AS value FROM counts
UNION ALL
  SELECT scope, version, 'mcc' AS metric, CAST(CASE WHEN sqrt((CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE)) * (CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE)) * (CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE)) * (CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE))) = 0 THEN 0.0 ELSE (CAST(TP AS DOUBLE) * CAST(TN AS DOUBLE) - CAST(FP AS DOUBLE) * CAST(FN AS DOUBLE)) / sqrt((CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE)) * (CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE)) * (CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE)) * (CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE))) END AS DOUBLE) AS value FROM counts
UNION ALL
  SELECT scope, version, 'precision_pos_yes' AS metric, CAST(CASE WHEN (CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE)) = 0 THEN 0.0 ELSE (CAST(TP AS DOUBLE)) / (CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE)) END AS DOUBLE) AS value FROM counts
UNION ALL
  SELECT scope, version, 'recall_pos_yes' AS metric, CAST(CASE WHEN (CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE)) = 0 THEN 0.0 ELSE (CAST(TP AS DOUBLE)) / (CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE)) END AS DOUBLE) AS value FROM counts
UNION ALL
  SELECT scope, version, 'f1_pos_yes' AS metric, CAST(CASE WHEN (2 * CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(FN AS DOUBLE)) = 0 THEN 0.0 ELSE (2 * CAST(TP AS DOUBLE)) / (2 * CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(FN AS DOUBLE)) END AS DOUBLE) AS value FROM counts
UNION ALL
  SELECT scope, version, 'precision_pos_no' AS metric, CAST(CASE WHEN (CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE)) = 0 THEN 0.0 ELSE (CAST(TN AS DOUBLE)) / (CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE)) END AS DOUBLE) AS value FROM counts
UNION ALL
  SELECT scope, version, 'recall_pos_no' AS metric, CAST(CASE WHEN (CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE)) = 0 THEN 0.0 ELSE (CAST(TN AS DOUBLE)) / (CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE)) END AS DOUBLE) AS value FROM counts
UNION ALL
  SELECT scope, version, 'f1_pos_no' AS metric, CAST(CASE WHEN (2 * CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE) + CAST(FP AS DOUBLE)) = 0 THEN 0.0 ELSE (2 * CAST(TN AS DOUBLE)) / (2 * CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE) + CAST(FP AS DOUBLE)) END AS DOUBLE) AS value FROM counts
UNION ALL
  SELECT scope, version, 'specificity_tnr' AS metric, CAST(CASE WHEN (CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE)) = 0 THEN 0.0 ELSE (CAST(TN AS DOUBLE)) / (CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE)) END AS DOUBLE) AS value FROM counts
