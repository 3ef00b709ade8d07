SELECT Contract AS value, count(*) AS n, count(*) FILTER (WHERE Churn = 'Yes') AS churned,
       count(*) FILTER (WHERE Churn = 'Yes') / count(*) AS churn_rate
FROM subscribers WHERE Contract IS NOT NULL GROUP BY Contract
