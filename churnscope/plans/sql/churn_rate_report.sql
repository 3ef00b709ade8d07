WITH f AS (SELECT * FROM subscribers WHERE CAST(InternetService AS VARCHAR) = 'Fiber optic')
SELECT Contract AS value, false AS is_total, count(*) AS n,
       count(*) FILTER (WHERE Churn = 'Yes') AS churned,
       count(*) FILTER (WHERE Churn = 'Yes') / count(*) AS churn_rate
FROM f WHERE Contract IS NOT NULL GROUP BY Contract
UNION ALL
SELECT NULL, true, count(*), count(*) FILTER (WHERE Churn = 'Yes'),
       coalesce(count(*) FILTER (WHERE Churn = 'Yes') / nullif(count(*), 0), 0.0)
FROM f
