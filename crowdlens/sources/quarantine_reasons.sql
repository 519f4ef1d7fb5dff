-- First failing check of each unusable response.
-- DuckDB over the survey tables registered as views under their names.
WITH responses AS (SELECT DISTINCT * FROM judgments),
t AS (SELECT response_id,
        CASE WHEN QuestionNum IS NULL OR SurveyVersion IS NULL OR ByWho IS NULL THEN 'missing_key'
             WHEN SurveyVersion NOT BETWEEN 1 AND 4 THEN 'bad_version'
             WHEN (CASE WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END) IS NULL THEN 'bad_gold'
             WHEN (CASE WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END) IS NULL THEN 'bad_vote'
             WHEN ConfidenceLevel NOT BETWEEN 0 AND 100 THEN 'bad_confidence'
             WHEN DecisionTime < 0 THEN 'bad_time' END AS reason
      FROM responses)
SELECT response_id, reason FROM t WHERE reason IS NOT NULL
