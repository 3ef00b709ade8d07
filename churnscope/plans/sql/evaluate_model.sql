WITH src AS (SELECT * FROM subscribers),
{{score_rows}},
l AS (SELECT p, Prediction, Churn = 'Yes' AS y FROM scored WHERE Churn IN ('Yes', 'No')),
per AS (SELECT p, count(*) FILTER (WHERE y) AS pos, count(*) FILTER (WHERE NOT y) AS neg FROM l GROUP BY p),
cum AS (SELECT p, pos, neg, coalesce(sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM per),
auc AS (SELECT sum(pos * (nb + 0.5 * neg)) / ((SELECT sum(pos) FROM per) * (SELECT sum(neg) FROM per)) AS auc FROM cum),
cnt AS (SELECT count(*) AS n,
               count(*) FILTER (WHERE Prediction = 1 AND y) AS tp,
               count(*) FILTER (WHERE Prediction = 1 AND NOT y) AS fp,
               count(*) FILTER (WHERE Prediction <> 1 AND y) AS fn,
               count(*) FILTER (WHERE (Prediction = 1) = y) AS ok FROM l)
SELECT n, (SELECT auc FROM auc) AS auc, ok / nullif(n, 0) AS accuracy, tp / nullif(tp + fp, 0) AS precision,
       tp / nullif(tp + fn, 0) AS recall, 2.0 * tp / nullif(2.0 * tp + fp + fn, 0) AS f1
FROM cnt
