-- Train-only rater statistics per fold (direct per-fold aggregation).
-- DuckDB over the survey tables registered as views under their names.
WITH responses AS (SELECT DISTINCT * FROM judgments),
labels AS (SELECT *, CASE WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END AS vote01, CASE WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END AS gold01 FROM responses),
labelled AS (SELECT * FROM labels WHERE gold01 IS NOT NULL),
folds AS (
  SELECT SurveyVersion AS fold FROM labelled WHERE SurveyVersion IS NOT NULL GROUP BY SurveyVersion
  HAVING count(*) < (SELECT count(*) FROM labelled))
SELECT CAST(f.fold AS INTEGER) AS fold, l.ByWho, avg(DecisionTime) AS MIDT, avg(ConfidenceLevel) AS MICL,
       min(DecisionTime) AS dt_min, max(DecisionTime) AS dt_max,
       min(ConfidenceLevel) AS cl_min, max(ConfidenceLevel) AS cl_max,
       CAST(count(*) FILTER (WHERE vote01 = 1 AND gold01 = 1) AS DOUBLE) AS NoCY,
       CAST(count(*) FILTER (WHERE vote01 = 0 AND gold01 = 0) AS DOUBLE) AS NoCN,
       CAST(count(*) FILTER (WHERE vote01 = 1 AND gold01 = 1) - count(*) FILTER (WHERE vote01 = 0 AND gold01 = 0)
            AS DOUBLE) AS Diff_CAns
FROM folds f JOIN labelled l ON l.SurveyVersion IS DISTINCT FROM f.fold
WHERE l.ByWho IS NOT NULL GROUP BY f.fold, l.ByWho
