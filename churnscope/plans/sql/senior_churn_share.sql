WITH s AS (SELECT CASE SeniorCitizen WHEN 0 THEN 'Non-Senior' WHEN 1 THEN 'Senior' END AS segment, Churn
           FROM subscribers)
SELECT segment, Churn AS label, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY segment) AS proportion
FROM s WHERE segment IS NOT NULL AND Churn IS NOT NULL GROUP BY segment, Churn
