WITH b AS (SELECT CASE WHEN tenure >= 60 THEN 4 WHEN tenure >= 24 THEN 3 WHEN tenure >= 12 THEN 2
                       WHEN tenure >= 6 THEN 1 WHEN tenure >= 0 THEN 0 END AS bucket, Churn
           FROM subscribers)
SELECT CAST(bucket AS INTEGER) AS bucket, count(*) AS n, count(*) FILTER (WHERE Churn = 'Yes') AS churned,
       count(*) FILTER (WHERE Churn = 'Yes') / count(*) AS churn_rate
FROM b WHERE bucket IS NOT NULL GROUP BY bucket
