WITH v AS (SELECT Contract AS value, MonthlyCharges AS x FROM subscribers
           WHERE Contract IS NOT NULL AND MonthlyCharges IS NOT NULL),
     q AS (SELECT value, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
                  quantile_cont(x, 0.75) AS q3 FROM v GROUP BY value),
     f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.value, f.n, f.q1, f.median, f.q3,
       min(v.x) FILTER (WHERE v.x >= f.lo) AS lower_whisker,
       max(v.x) FILTER (WHERE v.x <= f.hi) AS upper_whisker,
       count(*) FILTER (WHERE v.x < f.lo OR v.x > f.hi) AS n_outliers
FROM f JOIN v ON v.value = f.value
GROUP BY f.value, f.n, f.q1, f.median, f.q3
