-- Train median of each numeric crowd feature per fold.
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
  FROM labelled WHERE SurveyVersion IS NOT NULL AND QuestionNum IS NOT NULL GROUP BY SurveyVersion, QuestionNum),
qfolds AS (SELECT DISTINCT SurveyVersion AS fold FROM crowd),
vals AS (
  SELECT CAST(f.fold AS INTEGER) AS fold, u.feature, u.value
  FROM qfolds f JOIN crowd c ON c.SurveyVersion <> f.fold,
  LATERAL (VALUES ('conf_mean', c.conf_mean), ('conf_std', c.conf_std), ('time_mean', c.time_mean),
                  ('time_std', c.time_std), ('clicks_mean', c.clicks_mean), ('clicks_std', c.clicks_std))
          AS u(feature, value))
SELECT fold, feature, median(value) AS median FROM vals GROUP BY fold, feature HAVING count(value) > 0
