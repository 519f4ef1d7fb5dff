-- Per-rater mean confidence minus accuracy.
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
  FROM labels l JOIN truth t USING (SurveyVersion, QuestionNum))
SELECT ByWho, count(*) AS n, avg(ConfidenceLevel / 100.0) AS mean_confidence, avg(CAST(correct AS DOUBLE)) AS accuracy,
       avg(ConfidenceLevel / 100.0) - avg(CAST(correct AS DOUBLE)) AS calibration
FROM graded WHERE ByWho IS NOT NULL AND ConfidenceLevel IS NOT NULL GROUP BY ByWho
