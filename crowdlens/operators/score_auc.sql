-- Exact ROC AUC of each median algorithm score, overall and per version.
-- DuckDB over the survey tables registered as views under their names.
WITH responses AS (SELECT DISTINCT * FROM judgments),
labels AS (SELECT *, CASE WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END AS vote01, CASE WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END AS gold01 FROM responses),
labelled AS (SELECT * FROM labels WHERE gold01 IS NOT NULL),
truth AS (
  SELECT SurveyVersion, QuestionNum,
         CASE WHEN count(*) FILTER (WHERE gold01 = 1) > count(*) FILTER (WHERE gold01 = 0) THEN 1 ELSE 0 END AS y
  FROM labelled WHERE SurveyVersion IS NOT NULL AND QuestionNum IS NOT NULL GROUP BY SurveyVersion, QuestionNum),
med AS (SELECT SurveyVersion, QuestionNum, median(Santos) AS Santos, median(Starnie) AS Starnie, median(D3L) AS D3L
        FROM responses WHERE SurveyVersion IS NOT NULL AND QuestionNum IS NOT NULL GROUP BY SurveyVersion, QuestionNum),
scored AS (SELECT t.SurveyVersion, t.y, s.score, s.value
           FROM truth t JOIN med USING (SurveyVersion, QuestionNum),
           LATERAL (VALUES ('Santos', med.Santos), ('Starnie', med.Starnie), ('D3L', med.D3L)) AS s(score, value)
           WHERE s.value IS NOT NULL),
scoped AS (SELECT score, 'overall' AS scope, CAST(NULL AS INTEGER) AS version, value, y FROM scored
           UNION ALL SELECT score, 'version', SurveyVersion, value, y FROM scored),
pts AS (SELECT score, scope, version, value, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
        FROM scoped GROUP BY ALL),
cum AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY score, scope, version ORDER BY value
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM pts)
SELECT score, scope, version,
       CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
            ELSE sum(pos * (below + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE)) END AS auc,
       CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg
FROM cum GROUP BY score, scope, version
