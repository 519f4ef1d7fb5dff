-- Vote counts per question over distinct responses (final stream state).
-- DuckDB over the survey tables registered as views under their names.
WITH responses AS (SELECT DISTINCT response_id, SurveyVersion, QuestionNum, SurveyAnswer FROM judgments),
votes AS (
  SELECT SurveyVersion, QuestionNum,
         CASE WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1
              WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0
         END AS vote01
  FROM responses WHERE SurveyVersion IS NOT NULL AND QuestionNum IS NOT NULL)
SELECT SurveyVersion, QuestionNum,
       CAST(count(*) AS BIGINT) AS n_total,
       CAST(count(*) FILTER (WHERE vote01 = 1) AS BIGINT) AS n_yes,
       CAST(count(*) FILTER (WHERE vote01 = 0) AS BIGINT) AS n_no,
       CAST(count(*) FILTER (WHERE vote01 IS NULL) AS BIGINT) AS n_null
FROM votes GROUP BY SurveyVersion, QuestionNum
