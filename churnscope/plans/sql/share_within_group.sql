SELECT Contract AS "group", Churn AS label, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY Contract) AS proportion
FROM subscribers WHERE Contract IS NOT NULL AND Churn IS NOT NULL GROUP BY Contract, Churn
