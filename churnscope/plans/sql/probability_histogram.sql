WITH src AS (SELECT * FROM subscribers),
{{score_rows}},
b AS (SELECT min(Churn_Probability) AS lo, max(Churn_Probability) AS hi FROM scored),
r AS (SELECT s.Churn_Probability AS x, s.Churn_Label, b.lo, b.hi, (b.hi - b.lo) / 40.0 AS w,
             CAST(floor((s.Churn_Probability - b.lo) / ((b.hi - b.lo) / 40.0)) AS INTEGER) AS raw
      FROM scored s, b WHERE s.Churn_Probability IS NOT NULL AND s.Churn_Label IS NOT NULL AND b.hi > b.lo),
f AS (SELECT *, least(greatest(CASE WHEN x < lo + raw * w THEN raw - 1
                                    WHEN x >= lo + (raw + 1) * w THEN raw + 1 ELSE raw END, 0), 39) AS bin FROM r)
SELECT bin, Churn_Label, lo + bin * w AS lower, lo + (bin + 1) * w AS upper, count(*) AS n
FROM f GROUP BY bin, Churn_Label, lo, w
UNION ALL
SELECT 0, s.Churn_Label, b.lo, b.hi, count(*) FROM scored s, b
WHERE b.hi = b.lo AND s.Churn_Label IS NOT NULL GROUP BY s.Churn_Label, b.lo, b.hi
