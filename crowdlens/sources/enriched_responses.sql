-- Responses with latest rater profile and table-pair facts.
-- DuckDB over the survey tables registered as views under their names.
WITH responses AS (SELECT DISTINCT * FROM judgments),
prof AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ByWho ORDER BY profile_at DESC NULLS LAST,
                                 Age DESC NULLS LAST, Education DESC NULLS LAST) AS rn
                                 FROM raters WHERE ByWho IS NOT NULL) WHERE rn = 1)
SELECT r.response_id, r.ByWho, r.QuestionNum, p.Age, p.Education, p.EngProf, p.Major, p.ResolutionLen,
       t.domain, t.left_rows, t.right_rows
FROM responses r LEFT JOIN prof p ON p.ByWho = r.ByWho LEFT JOIN table_pairs t ON t.QuestionNum = r.QuestionNum
