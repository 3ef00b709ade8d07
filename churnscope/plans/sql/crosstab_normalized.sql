WITH b AS (SELECT InternetService AS r, Churn AS c FROM subscribers
           WHERE InternetService IS NOT NULL AND Churn IS NOT NULL),
     rv AS (SELECT DISTINCT r FROM b), cv AS (SELECT DISTINCT c FROM b),
     cnt AS (SELECT r, c, count(*) AS n FROM b GROUP BY r, c),
     tot AS (SELECT r, count(*) AS t FROM b GROUP BY r)
SELECT rv.r AS row_value, cv.c AS col_value, coalesce(cnt.n, 0) AS n,
       coalesce(cnt.n, 0) / tot.t AS share
FROM rv CROSS JOIN cv
LEFT JOIN cnt ON cnt.r = rv.r AND cnt.c = cv.c
JOIN tot ON tot.r = rv.r
