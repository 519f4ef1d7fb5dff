-- Exact 7-NN vote of held-out questions on (n_yes, n_no), by brute force.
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
q AS (SELECT SurveyVersion, QuestionNum, n_yes, n_total - n_yes AS n_no, CASE WHEN g1 > g0 THEN 1 ELSE 0 END AS y
      FROM crowd),
pairs AS (
  SELECT t.SurveyVersion, t.QuestionNum, t.y, r.y AS ry,
         row_number() OVER (PARTITION BY t.SurveyVersion, t.QuestionNum
                            ORDER BY (t.n_yes - r.n_yes) * (t.n_yes - r.n_yes) + (t.n_no - r.n_no) * (t.n_no - r.n_no),
                                     r.SurveyVersion, r.QuestionNum) AS rn
  FROM q t JOIN q r ON r.SurveyVersion <> t.SurveyVersion)
SELECT SurveyVersion, QuestionNum, SurveyVersion AS holdout_version, sum(ry) / 7.0 AS proba,
       CASE WHEN sum(ry) / 7.0 > 0.5 THEN 1 ELSE 0 END AS label, any_value(y) AS y
FROM pairs WHERE rn <= 7 GROUP BY SurveyVersion, QuestionNum
