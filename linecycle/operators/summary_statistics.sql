-- Descriptive statistics per group. The enclosing statement defines observations (grp, x).
SELECT grp,
       count(x) AS n,
       count(*) FILTER (x = 0) AS zeros,
       avg(x) AS mean,
       stddev_samp(x) AS stddev,
       min(x) AS minimum,
       quantile_cont(x, 0.25) AS q1,
       quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3,
       max(x) AS maximum
FROM observations
GROUP BY grp
