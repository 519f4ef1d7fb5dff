-- Raters answering in both versions of each ordered version pair.
-- DuckDB over the survey tables registered as views under their names.
WITH responses AS (SELECT DISTINCT * FROM judgments),
r AS (SELECT * FROM responses WHERE ByWho IS NOT NULL AND SurveyVersion IS NOT NULL),
per AS (SELECT ByWho, SurveyVersion, count(*) AS n FROM r GROUP BY ByWho, SurveyVersion),
v AS (SELECT DISTINCT SurveyVersion FROM r),
grid AS (SELECT a.SurveyVersion AS version_a, b.SurveyVersion AS version_b FROM v a, v b
         WHERE a.SurveyVersion <> b.SurveyVersion)
SELECT version_a, version_b,
       (SELECT count(*) FROM per pa JOIN per pb ON pa.ByWho = pb.ByWho
        WHERE pa.SurveyVersion = version_a AND pb.SurveyVersion = version_b) AS n_raters,
       coalesce((SELECT CAST(sum(pa.n) AS BIGINT) FROM per pa JOIN per pb ON pa.ByWho = pb.ByWho
        WHERE pa.SurveyVersion = version_a AND pb.SurveyVersion = version_b), 0) AS n_responses_a
FROM grid
