-- Train / test side of every labelled response in every fold.
-- DuckDB over the survey tables registered as views under their names.
WITH responses AS (SELECT DISTINCT * FROM judgments),
labels AS (SELECT *, CASE WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END AS vote01, CASE WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END AS gold01 FROM responses),
labelled AS (SELECT * FROM labels WHERE gold01 IS NOT NULL),
folds AS (
  SELECT SurveyVersion AS fold FROM labelled WHERE SurveyVersion IS NOT NULL GROUP BY SurveyVersion
  HAVING count(*) < (SELECT count(*) FROM labelled))
SELECT CAST(f.fold AS INTEGER) AS fold, l.response_id,
       CASE WHEN l.SurveyVersion IS NOT DISTINCT FROM f.fold THEN 'test' ELSE 'train' END AS side
FROM folds f CROSS JOIN labelled l
