-- Krippendorff's alpha of final votes, from all ordered pairs of votes on a question.
-- DuckDB over the survey tables registered as views under their names.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ByWho, SurveyVersion, QuestionNum
                               ORDER BY submitted_at DESC, response_id DESC) AS rn
  FROM judgments WHERE ByWho IS NOT NULL AND SurveyVersion IS NOT NULL AND QuestionNum IS NOT NULL),
votes AS (
  SELECT SurveyVersion, QuestionNum, ByWho,
         CASE WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1
              WHEN lower(regexp_replace(SurveyAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END AS vote
  FROM ranked WHERE rn = 1),
paired AS (
  SELECT *, count(*) OVER (PARTITION BY SurveyVersion, QuestionNum) AS n FROM votes WHERE vote IS NOT NULL
  QUALIFY n > 1),
scoped AS (
  SELECT 'overall' AS scope, CAST(NULL AS INTEGER) AS version, * FROM paired
  UNION ALL SELECT 'version', SurveyVersion, * FROM paired),
observed AS (
  SELECT a.scope, a.version, sum(CASE WHEN a.vote <> b.vote THEN 1.0 / (a.n - 1) ELSE 0 END) AS apart
  FROM scoped a JOIN scoped b
    ON a.scope = b.scope AND a.SurveyVersion = b.SurveyVersion AND a.QuestionNum = b.QuestionNum AND a.ByWho <> b.ByWho
  GROUP BY ALL),
totals AS (
  SELECT scope, version, count(DISTINCT (SurveyVersion, QuestionNum)) AS n_questions, count(*) AS n_votes,
         sum(vote) AS yes, count(*) - sum(vote) AS no
  FROM scoped GROUP BY scope, version)
SELECT t.scope, t.version, n_questions, n_votes,
       1 - apart / (2.0 * yes * no / (n_votes - 1)) AS alpha
FROM totals t JOIN observed o ON t.scope = o.scope AND t.version IS NOT DISTINCT FROM o.version
