-- Crowd-majority metrics on questions answered by the ten best raters.
-- DuckDB over the survey tables registered as views under their names.
WITH responses AS (SELECT DISTINCT * FROM judgments),
labels AS (SELECT *, CASE WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END AS vote01, CASE WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END AS gold01 FROM responses),
labelled AS (SELECT * FROM labels WHERE gold01 IS NOT NULL),
truth AS (
  SELECT SurveyVersion, QuestionNum,
         CASE WHEN count(*) FILTER (WHERE gold01 = 1) > count(*) FILTER (WHERE gold01 = 0) THEN 1 ELSE 0 END AS y
  FROM labelled WHERE SurveyVersion IS NOT NULL AND QuestionNum IS NOT NULL GROUP BY SurveyVersion, QuestionNum),
graded AS (
  SELECT l.*, t.y, coalesce(l.vote01 = t.y, false) AS correct
  FROM labels l JOIN truth t USING (SurveyVersion, QuestionNum)),
acc AS (SELECT ByWho, count(*) AS n_rows, avg(CAST(correct AS DOUBLE)) AS accuracy
            FROM graded WHERE ByWho IS NOT NULL GROUP BY ByWho),
top AS (SELECT CAST(row_number() OVER (ORDER BY accuracy DESC, n_rows DESC, ByWho) AS INTEGER) AS rank,
                    ByWho, accuracy, n_rows FROM acc
            ORDER BY accuracy DESC, n_rows DESC, ByWho LIMIT 10),
majority AS (
  SELECT SurveyVersion, QuestionNum, count(*) AS n_responses,
         count(*) FILTER (WHERE vote01 = 1) AS n_yes,
         CASE WHEN count(*) FILTER (WHERE gold01 = 1) > count(*) FILTER (WHERE gold01 = 0) THEN 1 ELSE 0 END AS y,
         CASE WHEN 2 * count(*) FILTER (WHERE vote01 = 1) > count(*) THEN 1 ELSE 0 END AS label
  FROM labels WHERE SurveyVersion IS NOT NULL AND QuestionNum IS NOT NULL GROUP BY SurveyVersion, QuestionNum
  HAVING count(gold01) > 0),
touched AS (SELECT DISTINCT SurveyVersion, QuestionNum FROM responses
            WHERE ByWho IN (SELECT ByWho FROM top) AND SurveyVersion IS NOT NULL AND QuestionNum IS NOT NULL),
sub AS (SELECT m.* FROM majority m JOIN touched USING (SurveyVersion, QuestionNum)),
scopes AS (SELECT 'overall' AS scope, CAST(NULL AS INTEGER) AS version
           UNION ALL SELECT DISTINCT 'version', CAST(SurveyVersion AS INTEGER) FROM majority),
sc AS (
  SELECT 'overall' AS scope, CAST(NULL AS INTEGER) AS version,
         count(*) FILTER (WHERE label = 1 AND y = 1) AS TP, count(*) FILTER (WHERE label = 1 AND y = 0) AS FP,
         count(*) FILTER (WHERE label = 0 AND y = 0) AS TN, count(*) FILTER (WHERE label = 0 AND y = 1) AS FN
  FROM sub HAVING count(*) > 0
  UNION ALL
  SELECT 'version', CAST(SurveyVersion AS INTEGER),
         count(*) FILTER (WHERE label = 1 AND y = 1), count(*) FILTER (WHERE label = 1 AND y = 0),
         count(*) FILTER (WHERE label = 0 AND y = 0), count(*) FILTER (WHERE label = 0 AND y = 1)
  FROM sub GROUP BY SurveyVersion),
counts AS (SELECT s.scope, s.version, c.TP, c.FP, c.TN, c.FN FROM scopes s
           LEFT JOIN sc c ON s.scope = c.scope AND s.version IS NOT DISTINCT FROM c.version)
  SELECT scope, version, 'accuracy' AS metric, CAST(CASE WHEN ((CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE))) = 0 THEN 0.0 ELSE (CAST(TP AS DOUBLE) + CAST(TN AS DOUBLE)) / ((CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE))) END AS DOUBLE) AS value FROM counts
UNION ALL
  SELECT scope, version, 'f1_macro' AS metric, CAST(CASE WHEN (CAST((CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE) + CAST(FP AS DOUBLE)) > 0 AS DOUBLE) + CAST((CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(FN AS DOUBLE)) > 0 AS DOUBLE)) = 0 THEN 0.0 ELSE ((CASE WHEN (2 * CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(FN AS DOUBLE)) = 0 THEN 0.0 ELSE (2 * CAST(TP AS DOUBLE)) / (2 * CAST(TP AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(FN AS DOUBLE)) END) * CAST((CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE) + CAST(FP AS DOUBLE)) > 0 AS DOUBLE) + (CASE WHEN (2 * CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE) + CAST(FP AS DOUBLE)) = 0 THEN 0.0 ELSE (2 * CAST(TN AS DOUBLE)) / (2 * CAST(TN AS DOUBLE) + CAST(FN AS DOUBLE) + CAST(FP AS DOUBLE)) END) * CAST((CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(FN AS DOUBLE)) > 0 AS DOUBLE)) / (CAST((CAST(TP AS DOUBLE) + CAST(FN AS DOUBLE) + CAST(FP AS DOUBLE)) > 0 AS DOUBLE) + CAST((CAST(TN AS DOUBLE) + CAST(FP AS DOUBLE) + CAST(FN AS DOUBLE)) > 0 AS DOUBLE)) END AS DOUBLE) AS value FROM counts
UNION ALL SELECT scope, version, 'TP', CAST(TP AS DOUBLE) FROM counts
UNION ALL SELECT scope, version, 'FP', CAST(FP AS DOUBLE) FROM counts
UNION ALL SELECT scope, version, 'TN', CAST(TN AS DOUBLE) FROM counts
UNION ALL SELECT scope, version, 'FN', CAST(FN AS DOUBLE) FROM counts
