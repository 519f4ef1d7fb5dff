-- Question table of the score-only baseline.
-- DuckDB over the survey tables registered as views under their names.
WITH responses AS (SELECT DISTINCT * FROM judgments),
c AS (SELECT SurveyVersion, QuestionNum, ActualAnswer, count(*) AS n FROM responses WHERE SurveyVersion IS NOT NULL AND QuestionNum IS NOT NULL
      GROUP BY SurveyVersion, QuestionNum, ActualAnswer),
w AS (SELECT *, row_number() OVER (PARTITION BY SurveyVersion, QuestionNum
                                   ORDER BY n DESC, coalesce(ActualAnswer, 'nan'), ActualAnswer IS NULL) AS rn FROM c),
g AS (SELECT SurveyVersion, QuestionNum, CASE WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END AS y FROM w WHERE rn = 1),
f AS (SELECT SurveyVersion, QuestionNum, median(Santos) AS Santos, median(Starnie) AS Starnie,
             median(D3L) AS D3L, coalesce(first(Browser ORDER BY submitted_at, response_id) FILTER (WHERE Browser IS NOT NULL AND regexp_replace(Browser, '^\s+|\s+$', '', 'g') <> ''), '') AS Browser
      FROM responses WHERE SurveyVersion IS NOT NULL AND QuestionNum IS NOT NULL GROUP BY SurveyVersion, QuestionNum)
SELECT f.SurveyVersion, f.QuestionNum, Santos, Starnie, D3L, Browser, y
FROM f JOIN g USING (SurveyVersion, QuestionNum) WHERE y IS NOT NULL
