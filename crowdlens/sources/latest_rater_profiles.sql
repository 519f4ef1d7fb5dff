-- Latest profile of each rater.
-- DuckDB over the survey tables registered as views under their names.
WITH prof AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ByWho ORDER BY profile_at DESC NULLS LAST,
                                 Age DESC NULLS LAST, Education DESC NULLS LAST) AS rn
                                 FROM raters WHERE ByWho IS NOT NULL) WHERE rn = 1)
SELECT ByWho, Age, Education, EngProf, Major, Resolution, ResolutionLen, home_version, profile_at FROM prof
