-- Most frequent train value of each categorical field per fold.
-- DuckDB over the survey tables registered as views under their names.
WITH responses AS (SELECT DISTINCT * FROM judgments),
labels AS (SELECT *, CASE WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END AS vote01, CASE WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END AS gold01 FROM responses),
labelled AS (SELECT * FROM labels WHERE gold01 IS NOT NULL),
folds AS (
  SELECT SurveyVersion AS fold FROM labelled WHERE SurveyVersion IS NOT NULL GROUP BY SurveyVersion
  HAVING count(*) < (SELECT count(*) FROM labelled)),
prof AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ByWho ORDER BY profile_at DESC NULLS LAST,
                                 Age DESC NULLS LAST, Education DESC NULLS LAST) AS rn
                                 FROM raters WHERE ByWho IS NOT NULL) WHERE rn = 1),
cats AS (SELECT l.SurveyVersion, u.feature, u.value
         FROM labelled l LEFT JOIN prof p USING (ByWho),
         LATERAL (VALUES ('Browser', l.Browser), ('OS', l.OS), ('Education', p.Education), ('Major', p.Major))
                 AS u(feature, value)),
cnt AS (SELECT CAST(f.fold AS INTEGER) AS fold, c.feature, c.value, count(*) AS n
        FROM folds f JOIN cats c ON c.SurveyVersion IS DISTINCT FROM f.fold
        WHERE c.value IS NOT NULL GROUP BY f.fold, c.feature, c.value),
best AS (SELECT fold, feature, value FROM (
           SELECT *, row_number() OVER (PARTITION BY fold, feature ORDER BY n DESC, value) AS rn FROM cnt)
         WHERE rn = 1),
grid AS (SELECT CAST(f.fold AS INTEGER) AS fold, x.feature FROM folds f,
         (VALUES ('Browser'), ('OS'), ('Education'), ('Major')) AS x(feature))
SELECT g.fold, g.feature, b.value AS mode FROM grid g LEFT JOIN best b USING (fold, feature)
