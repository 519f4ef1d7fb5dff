-- Question gold from the most frequent raw gold text, mapped afterwards.
-- DuckDB over the survey tables registered as views under their names.
WITH responses AS (SELECT DISTINCT * FROM judgments),
c AS (SELECT SurveyVersion, QuestionNum, ActualAnswer, count(*) AS n FROM responses WHERE SurveyVersion IS NOT NULL AND QuestionNum IS NOT NULL
      GROUP BY SurveyVersion, QuestionNum, ActualAnswer),
w AS (SELECT *, row_number() OVER (PARTITION BY SurveyVersion, QuestionNum
                                   ORDER BY n DESC, coalesce(ActualAnswer, 'nan'), ActualAnswer IS NULL) AS rn FROM c)
SELECT SurveyVersion, QuestionNum, ActualAnswer AS gold_text, CASE WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END AS y
FROM w WHERE rn = 1 AND (CASE WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END) IS NOT NULL
