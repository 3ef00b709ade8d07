WITH m AS (
  SELECT * FROM subscribers
  WHERE gender IN ('Female', 'Male') AND Contract IN ('Month-to-month', 'One year')
    AND InternetService IN ('Fiber optic', 'DSL') AND CAST(SeniorCitizen AS VARCHAR) IN ('0', '1'))
SELECT count(*) AS n_customers,
       coalesce(100.0 * count(*) FILTER (WHERE Churn = 'Yes') / nullif(count(*), 0), 0.0) AS churn_pct,
       avg(MonthlyCharges) AS avg_monthly, avg(tenure) AS avg_tenure, avg(TotalCharges) AS avg_total
FROM m
