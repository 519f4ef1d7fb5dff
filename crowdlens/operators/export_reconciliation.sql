-- Answer keys present on only one side of export and compiled responses.
-- DuckDB over the survey tables registered as views under their names.
WITH responses AS (SELECT DISTINCT * FROM judgments),
e AS (SELECT ByWho, TRY_CAST(regexp_replace(regexp_replace(regexp_replace(version_text, '^\s+|\s+$', '', 'g'), '^[Vv]', ''), '^\s+|\s+$', '', 'g') AS INTEGER) AS SurveyVersion, unnest(answers).QuestionNum AS QuestionNum
      FROM survey_export WHERE ByWho IS NOT NULL),
ec AS (SELECT ByWho, SurveyVersion, QuestionNum, count(*) AS n FROM e GROUP BY ALL),
cc AS (SELECT ByWho, SurveyVersion, QuestionNum, count(*) AS n FROM responses
       WHERE ByWho IS NOT NULL AND SurveyVersion IS NOT NULL GROUP BY ALL)
SELECT ByWho, SurveyVersion, QuestionNum, 'export_only' AS side, n FROM ec
WHERE NOT EXISTS (SELECT 1 FROM cc WHERE cc.ByWho = ec.ByWho AND cc.SurveyVersion IS NOT DISTINCT FROM ec.SurveyVersion
                  AND cc.QuestionNum IS NOT DISTINCT FROM ec.QuestionNum)
UNION ALL
SELECT ByWho, SurveyVersion, QuestionNum, 'compiled_only', n FROM cc
WHERE NOT EXISTS (SELECT 1 FROM ec WHERE cc.ByWho = ec.ByWho AND cc.SurveyVersion IS NOT DISTINCT FROM ec.SurveyVersion
                  AND cc.QuestionNum IS NOT DISTINCT FROM ec.QuestionNum)
