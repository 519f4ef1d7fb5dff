-- Crowd feature table per question (votes, confidence, time, clicks, gold).
-- DuckDB over the survey tables registered as views under their names.
WITH responses AS (SELECT DISTINCT * FROM judgments),
labels AS (SELECT *, CASE WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END AS vote01, CASE WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END AS gold01 FROM responses),
labelled AS (SELECT * FROM labels WHERE gold01 IS NOT NULL),
crowd AS (
  SELECT SurveyVersion, QuestionNum, count(*) AS n_total,
         count(*) FILTER (WHERE vote01 = 1) AS n_yes,
         count(*) FILTER (WHERE gold01 = 1) AS g1, count(*) FILTER (WHERE gold01 = 0) AS g0,
         avg(ConfidenceLevel) AS conf_mean, stddev_samp(ConfidenceLevel) AS conf_std,
         avg(CASE WHEN vote01 = 1 THEN ConfidenceLevel END) AS mean_conf_yes,
         avg(CASE WHEN vote01 = 0 THEN ConfidenceLevel END) AS mean_conf_no,
         avg(DecisionTime) AS time_mean, stddev_samp(DecisionTime) AS time_std,
         avg(ClickCount) AS clicks_mean, stddev_samp(ClickCount) AS clicks_std
  FROM labelled WHERE SurveyVersion IS NOT NULL AND QuestionNum IS NOT NULL GROUP BY SurveyVersion, QuestionNum)
SELECT SurveyVersion, QuestionNum, n_total, n_yes, n_total - n_yes AS n_no,
       n_yes / n_total AS prop_yes, 1 - n_yes / n_total AS prop_no,
       (CASE WHEN n_yes / n_total > 0 THEN -(n_yes / n_total) * ln(n_yes / n_total) ELSE 0 END + CASE WHEN 1 - (n_yes / n_total) > 0 THEN -(1 - (n_yes / n_total)) * ln(1 - (n_yes / n_total)) ELSE 0 END) AS vote_entropy,
       conf_mean, conf_std, mean_conf_yes, mean_conf_no, time_mean, time_std, clicks_mean, clicks_std,
       CASE WHEN g1 > g0 THEN 1 ELSE 0 END AS y
FROM crowd
