-- Accuracy and median time by the number of responses a rater had given before, in doubling bands.
-- DuckDB over the survey tables registered as views under their names.
WITH responses AS (SELECT DISTINCT * FROM judgments),
labels AS (SELECT *, CASE WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END AS vote01, CASE WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END AS gold01 FROM responses),
numbered AS (SELECT *, CASE WHEN gold01 IS NOT NULL THEN CAST(coalesce(vote01 = gold01, false) AS INTEGER) END AS correct,
                    row_number() OVER (PARTITION BY ByWho ORDER BY submitted_at, response_id) - 1 AS earlier
             FROM labels WHERE ByWho IS NOT NULL),
rated AS (SELECT *, avg(correct) OVER (PARTITION BY ByWho) AS own,
                 CASE WHEN earlier = 0 THEN 0 ELSE 1 << (length(ltrim(bin(earlier), '0')) - 1) END AS earlier_from
          FROM numbered)
SELECT CAST(earlier_from AS BIGINT) AS earlier_from, count(*) AS n_responses, count(DISTINCT ByWho) AS n_raters,
       avg(correct) AS accuracy, avg(own) FILTER (correct IS NOT NULL) AS own_accuracy, median(DecisionTime) AS median_time
FROM rated GROUP BY earlier_from
