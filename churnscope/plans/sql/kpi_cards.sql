WITH m AS (
  SELECT * FROM subscribers
  WHERE gender IN ('Female', 'Male') AND Contract IN ('Month-to-month', 'One year')
    AND InternetService IN ('Fiber optic', 'DSL') AND CAST(SeniorCitizen AS VARCHAR) IN ('0', '1')),
k AS (SELECT count(*) AS n,
             coalesce(100.0 * count(*) FILTER (WHERE Churn = 'Yes') / nullif(count(*), 0), 0.0) AS pct,
             avg(MonthlyCharges) AS am, avg(tenure) AS avg_t, avg(TotalCharges) AS atot FROM m)
SELECT format('{:,}', n) AS total_customers,
       printf('%.1f', pct) || '%' AS churn_rate,
       CASE WHEN am IS NULL THEN 'n/a' ELSE '$' || format('{:,.1f}', am) END AS avg_monthly,
       CASE WHEN avg_t IS NULL THEN 'n/a' ELSE printf('%.0f', avg_t) || ' months' END AS avg_tenure,
       CASE WHEN atot IS NULL THEN 'n/a' ELSE '$' || format('{:,.0f}', atot) END AS avg_total
FROM k
