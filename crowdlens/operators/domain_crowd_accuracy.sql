-- Crowd-majority accuracy and mean vote entropy per domain and version.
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
  HAVING count(gold01) > 0)
SELECT coalesce(p.domain, 'unknown') AS domain, m.SurveyVersion, count(*) AS n_questions,
       avg(CAST(m.label = m.y AS DOUBLE)) AS accuracy,
       avg((CASE WHEN m.n_yes / m.n_responses > 0 THEN -(m.n_yes / m.n_responses) * ln(m.n_yes / m.n_responses) ELSE 0 END + CASE WHEN 1 - (m.n_yes / m.n_responses) > 0 THEN -(1 - (m.n_yes / m.n_responses)) * ln(1 - (m.n_yes / m.n_responses)) ELSE 0 END)) AS mean_entropy
FROM majority m LEFT JOIN table_pairs p ON p.QuestionNum = m.QuestionNum
GROUP BY ALL
