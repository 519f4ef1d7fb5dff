-- Train extremes of decision-time fraction and explanation length per fold.
-- DuckDB over the survey tables registered as views under their names.
WITH responses AS (SELECT DISTINCT * FROM judgments),
labels AS (SELECT *, CASE WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END AS vote01, CASE WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END AS gold01 FROM responses),
labelled AS (SELECT * FROM labels WHERE gold01 IS NOT NULL),
folds AS (
  SELECT SurveyVersion AS fold FROM labelled WHERE SurveyVersion IS NOT NULL GROUP BY SurveyVersion
  HAVING count(*) < (SELECT count(*) FROM labelled)),
b AS (SELECT SurveyVersion, CAST(DecisionTime AS DOUBLE) / nullif(OverallSurveyDT, 0) AS dtf,
             CASE WHEN coalesce(regexp_replace(Explanation, '^\s+|\s+$', '', 'g') <> '', false) THEN length(Explanation) ELSE 0 END AS explen FROM labelled)
SELECT CAST(f.fold AS INTEGER) AS fold, min(dtf) AS dtf_min, max(dtf) AS dtf_max,
       CAST(min(explen) AS BIGINT) AS exp_min, CAST(max(explen) AS BIGINT) AS exp_max
FROM folds f JOIN b ON b.SurveyVersion IS DISTINCT FROM f.fold GROUP BY f.fold
