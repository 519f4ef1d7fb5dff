-- Expected accuracy of the majority of k responses drawn at random, overall and per version.
-- DuckDB over the survey tables registered as views under their names.
WITH responses AS (SELECT DISTINCT * FROM judgments),
labels AS (SELECT *, CASE WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END AS vote01, CASE WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1 WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END AS gold01 FROM responses),
questions AS (SELECT SurveyVersion, QuestionNum, count(*) AS n, count(*) FILTER (vote01 = 1) AS yes,
                     count(*) FILTER (gold01 = 1) > count(*) FILTER (gold01 = 0) AS truth
              FROM labels WHERE SurveyVersion IS NOT NULL AND QuestionNum IS NOT NULL
              GROUP BY ALL HAVING count(gold01) > 0),
scoped AS (SELECT 'overall' AS scope, CAST(NULL AS INTEGER) AS version, n, yes, truth FROM questions
           UNION ALL SELECT 'version', SurveyVersion, n, yes, truth FROM questions),
sizes AS (SELECT scope, version, unnest(range(1, max(n) + 1)) AS k FROM scoped GROUP BY scope, version),
draws AS (SELECT n, yes, unnest(range(1, n + 1)) AS drawn FROM (SELECT DISTINCT n, yes FROM questions)),
outcomes AS (SELECT n, yes, drawn, unnest(range(0, drawn + 1)) AS j FROM draws),
-- ways to draw j of the yes votes and the rest of the others, among all ways to draw
chances AS (SELECT n, yes, drawn, sum(CASE WHEN 2 * j > drawn AND j <= yes AND drawn - j <= n - yes THEN exp(
                       lgamma(yes + 1) - lgamma(j + 1) - lgamma(greatest(yes - j, 0) + 1)
                       + lgamma(n - yes + 1) - lgamma(drawn - j + 1) - lgamma(greatest(n - yes - drawn + j, 0) + 1)
                       - lgamma(n + 1) + lgamma(drawn + 1) + lgamma(n - drawn + 1)) ELSE 0 END) AS says_yes
            FROM outcomes GROUP BY ALL)
SELECT s.scope, s.version, CAST(s.k AS INTEGER) AS k,
       avg(CASE WHEN q.truth THEN c.says_yes ELSE 1 - c.says_yes END) AS expected_accuracy,
       count(*) FILTER (q.n >= s.k) AS n_questions
FROM sizes s JOIN scoped q ON s.scope = q.scope AND s.version IS NOT DISTINCT FROM q.version
JOIN chances c ON c.n = q.n AND c.yes = q.yes AND c.drawn = least(s.k, q.n)
GROUP BY s.scope, s.version, s.k
