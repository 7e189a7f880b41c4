-- uses: plays
WITH members AS (
    SELECT userid, min(week_start) AS cohort_week,
           count(*) OVER (PARTITION BY min(week_start)) AS cohort_size
    FROM plays
    GROUP BY userid
)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INT AS week_offset, cohort_size,
       count(DISTINCT userid) AS n_active, n_active / cohort_size AS retention
FROM plays JOIN members USING (userid)
GROUP BY cohort_week, week_offset, cohort_size
