WITH days AS (
    SELECT department_id, hired_at::DATE AS hire_date, count(*) AS n
    FROM hires WHERE department_id IS NOT NULL GROUP BY ALL
), baselines AS (
    SELECT *, coalesce(sum(n) OVER recent, 0) AS total,
           coalesce(sum(n * n) OVER recent, 0) AS squares
    FROM days
    WINDOW recent AS (PARTITION BY department_id ORDER BY hire_date
                      RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT department_id, hire_date, n AS hires, total / 28 AS baseline_mean,
       sqrt(28 * squares - total * total) / 28 AS baseline_stddev
FROM baselines
WHERE n >= 5 AND 28 * n > total
  AND (28 * n - total) * (28 * n - total) > 9 * (28 * squares - total * total)
