-- vote01 and gold01 per response with the per-column numeric fallback.
-- DuckDB over the survey tables registered as views under their names.
WITH responses AS (SELECT DISTINCT * FROM judgments)
SELECT response_id, CASE WHEN (SELECT avg(CAST((CASE WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END) IS NULL AS DOUBLE)) FROM responses) > 0.5 THEN (CASE WHEN isnan(TRY_CAST(SurveyAnswer AS DOUBLE)) THEN NULL ELSE TRY_CAST(SurveyAnswer AS DOUBLE) END) ELSE CAST(CASE WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END AS DOUBLE) END AS vote01, CASE WHEN (SELECT avg(CAST((CASE WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END) IS NULL AS DOUBLE)) FROM responses) > 0.5 THEN (CASE WHEN isnan(TRY_CAST(ActualAnswer AS DOUBLE)) THEN NULL ELSE TRY_CAST(ActualAnswer AS DOUBLE) END) ELSE CAST(CASE WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END AS DOUBLE) END AS gold01 FROM responses
