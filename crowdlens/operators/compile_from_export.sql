-- The answers of the raw export with gold label, table names and median scores.
-- DuckDB over the survey tables registered as views under their names.
WITH answers AS (WITH x AS (
  SELECT session_id, ByWho, version_text, finished, unnest(answers) AS a,
         generate_subscripts(answers, 1) - 1 AS position
  FROM survey_export)
SELECT session_id, CAST(position AS INTEGER) AS position, ByWho, TRY_CAST(regexp_replace(regexp_replace(regexp_replace(version_text, '^\s+|\s+$', '', 'g'), '^[Vv]', ''), '^\s+|\s+$', '', 'g') AS INTEGER) AS SurveyVersion,
       a.QuestionNum AS QuestionNum,
       CASE WHEN lower(regexp_replace(a.choice, '^\s+|\s+$', '', 'g')) IN ('unionable', 'yes') THEN 1
            WHEN lower(regexp_replace(a.choice, '^\s+|\s+$', '', 'g')) IN ('not unionable', 'no') THEN 0 END AS vote,
       TRY_CAST(regexp_replace(a.confidence, '^\s+|\s+$', '', 'g') AS INTEGER) AS ConfidenceLevel,
       CAST(round(TRY_CAST(regexp_replace(a.seconds, '^\s+|\s+$', '', 'g') AS DECIMAL(38, 12)) * 1000) AS BIGINT) AS DecisionTime,
       TRY_CAST(regexp_replace(a.clicks, '^\s+|\s+$', '', 'g') AS INTEGER) AS ClickCount,
       a.explanation AS Explanation, finished
FROM x),
labels AS (
  SELECT *, CASE WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('yes', 'y', '1', 'true', 't', 'unionable') THEN 1
                 WHEN lower(regexp_replace(ActualAnswer, '^\s+|\s+$', '', 'g')) IN ('no', 'n', '0', 'false', 'f', 'non-unionable', 'nonunionable', 'non_unionable') THEN 0 END AS gold
  FROM (SELECT DISTINCT * FROM judgments)),
facts AS (
  SELECT SurveyVersion, QuestionNum, median(Santos) AS Santos, median(Starnie) AS Starnie, median(D3L) AS D3L,
         CASE WHEN count(gold) > 0 THEN CAST(coalesce(sum(gold), 0) * 2 > count(gold) AS INTEGER) END AS ActualAnswer
  FROM labels GROUP BY SurveyVersion, QuestionNum)
SELECT a.session_id, a.position, a.ByWho, a.SurveyVersion, a.QuestionNum, a.vote AS SurveyAnswer, f.ActualAnswer,
       a.ConfidenceLevel, a.DecisionTime, a.ClickCount, a.Explanation, p.left_table, p.right_table,
       f.Santos, f.Starnie, f.D3L
FROM answers a LEFT JOIN facts f ON a.SurveyVersion = f.SurveyVersion AND a.QuestionNum = f.QuestionNum
LEFT JOIN table_pairs p ON a.QuestionNum = p.QuestionNum
