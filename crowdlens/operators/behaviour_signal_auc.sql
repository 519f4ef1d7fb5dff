-- Exact ROC AUC of each behaviour for right against wrong responses, overall and per version.
-- DuckDB over the survey tables registered as views under their names.
WITH responses AS (SELECT DISTINCT * FROM judgments),
labels AS (SELECT *, CASE WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END AS vote01, CASE WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END AS gold01 FROM responses),
labelled AS (SELECT *, coalesce(vote01 = gold01, false) AS correct,
                    CAST(DecisionTime AS DOUBLE) / nullif(OverallSurveyDT, 0) AS DecisionTimeFract,
                    CASE WHEN coalesce(regexp_replace(Explanation, '^\s+|\s+$', '', 'g') <> '', false) THEN length(Explanation) ELSE 0 END AS ExplanationsLen
             FROM labels WHERE gold01 IS NOT NULL),
long AS (SELECT SurveyVersion, correct, s.signal, s.value FROM labelled,
         LATERAL (VALUES ('ConfidenceLevel', CAST(ConfidenceLevel AS DOUBLE)), ('DecisionTime', DecisionTime),
                         ('ClickCount', ClickCount), ('FirstClick', FirstClick), ('LastClick', LastClick),
                         ('DecisionTimeFract', DecisionTimeFract), ('TimeDiff_FCnLC', LastClick - FirstClick),
                         ('ExplanationsLen', ExplanationsLen)) AS s(signal, value)),
scoped AS (SELECT signal, 'overall' AS scope, CAST(NULL AS INTEGER) AS version, correct, value FROM long
           UNION ALL SELECT signal, 'version', SurveyVersion, correct, value FROM long WHERE SurveyVersion IS NOT NULL),
points AS (SELECT signal, scope, version, value, count(*) FILTER (WHERE correct AND value IS NOT NULL) AS pos,
                  count(*) FILTER (WHERE NOT correct AND value IS NOT NULL) AS neg FROM scoped GROUP BY ALL),
below AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY signal, scope, version ORDER BY value NULLS FIRST
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS under FROM points)
SELECT signal, scope, version,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (under + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE)) END AS auc,
       CAST(sum(pos) AS BIGINT) AS n_correct, CAST(sum(neg) AS BIGINT) AS n_wrong
FROM below GROUP BY signal, scope, version
