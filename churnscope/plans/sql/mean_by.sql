SELECT Contract AS value, count(MonthlyCharges) AS n, avg(MonthlyCharges) AS mean
FROM subscribers WHERE Contract IS NOT NULL GROUP BY Contract
