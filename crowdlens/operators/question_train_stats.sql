-- Per-question timing, confidence and majority statistics.
-- DuckDB over the survey tables registered as views under their names.
WITH responses AS (SELECT DISTINCT * FROM judgments),
labels AS (SELECT *, CASE WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END AS vote01, CASE WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END AS gold01 FROM responses),
labelled AS (SELECT * FROM labels WHERE gold01 IS NOT NULL)
SELECT SurveyVersion, QuestionNum, avg(DecisionTime) AS MEDT, avg(ConfidenceLevel) AS MECL,
       min(DecisionTime) AS dt_min, max(DecisionTime) AS dt_max,
       min(ConfidenceLevel) AS cl_min, max(ConfidenceLevel) AS cl_max,
       CASE WHEN avg(vote01) > 0.5 THEN 1.0 WHEN avg(vote01) < 0.5 THEN 0.0 ELSE 0.5 END AS Majority
FROM labelled WHERE SurveyVersion IS NOT NULL AND QuestionNum IS NOT NULL GROUP BY SurveyVersion, QuestionNum
