SELECT Contract AS x, Churn AS color, count(*) AS n
FROM subscribers WHERE Contract IS NOT NULL AND Churn IS NOT NULL GROUP BY Contract, Churn
