WITH b AS (SELECT CAST(min(tenure) AS DOUBLE) AS lo, CAST(max(tenure) AS DOUBLE) AS hi FROM subscribers),
     v AS (SELECT CAST(tenure AS DOUBLE) AS x, Churn FROM subscribers
           WHERE tenure IS NOT NULL AND Churn IN ('Yes', 'No')),
     r AS (SELECT v.*, b.lo, b.hi, (b.hi - b.lo) / 36.0 AS w,
                  CAST(floor((v.x - b.lo) / ((b.hi - b.lo) / 36.0)) AS INTEGER) AS raw
           FROM v, b WHERE b.hi > b.lo),
     f AS (SELECT *, least(greatest(CASE WHEN x < lo + raw * w THEN raw - 1
                                         WHEN x >= lo + (raw + 1) * w THEN raw + 1
                                         ELSE raw END, 0), 35) AS bin FROM r)
SELECT bin, Churn AS churn, lo + bin * w AS lower, lo + (bin + 1) * w AS upper, count(*) AS n
FROM f GROUP BY bin, Churn, lo, w
UNION ALL
SELECT 0, Churn, b.lo, b.hi, count(*) FROM v, b WHERE b.hi = b.lo GROUP BY Churn, b.lo, b.hi
