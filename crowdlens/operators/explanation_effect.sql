-- Accuracy, confidence and median time with and without explanation per version.
-- DuckDB over the survey tables registered as views under their names.
WITH responses AS (SELECT DISTINCT * FROM judgments),
labels AS (SELECT *, CASE WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END AS vote01, CASE WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END AS gold01 FROM responses),
labelled AS (SELECT * FROM labels WHERE gold01 IS NOT NULL)
SELECT SurveyVersion, coalesce(regexp_replace(Explanation, '^\s+|\s+$', '', 'g') <> '', false) AS has_explanation, count(*) AS n,
       avg(CAST(coalesce(vote01 = gold01, false) AS DOUBLE)) AS accuracy,
       avg(ConfidenceLevel) AS mean_confidence, median(DecisionTime) AS median_time
FROM labelled WHERE SurveyVersion IS NOT NULL GROUP BY ALL
