WITH m AS (
  SELECT *, CAST(SeniorCitizen AS VARCHAR) AS senior FROM subscribers
  WHERE gender IN ('Female', 'Male') AND Contract IN ('Month-to-month', 'One year')
    AND InternetService IN ('Fiber optic', 'DSL') AND CAST(SeniorCitizen AS VARCHAR) IN ('0', '1')),
kpis AS (
  SELECT CAST(count(*) AS DOUBLE) AS n_customers, coalesce(100.0 * count(*) FILTER (WHERE Churn = 'Yes') / nullif(count(*), 0), 0.0) AS churn_pct,
         avg(MonthlyCharges) AS avg_monthly, avg(tenure) AS avg_tenure, avg(TotalCharges) AS avg_total FROM m),
traits AS (
  SELECT 'contract' AS panel, Contract AS x, Churn FROM m
  UNION ALL SELECT 'internet', InternetService, Churn FROM m
  UNION ALL SELECT 'senior', CASE senior WHEN '1' THEN 'Senior' ELSE 'Non-Senior' END, Churn FROM m),
trait_counts AS (SELECT panel, x, Churn, count(*) AS n FROM traits WHERE x IS NOT NULL AND Churn IS NOT NULL GROUP BY ALL),
services AS (SELECT 'OnlineSecurity' AS x, OnlineSecurity AS status, Churn FROM m UNION ALL SELECT 'OnlineBackup' AS x, OnlineBackup AS status, Churn FROM m UNION ALL SELECT 'DeviceProtection' AS x, DeviceProtection AS status, Churn FROM m UNION ALL SELECT 'TechSupport' AS x, TechSupport AS status, Churn FROM m UNION ALL SELECT 'StreamingTV' AS x, StreamingTV AS status, Churn FROM m UNION ALL SELECT 'StreamingMovies' AS x, StreamingMovies AS status, Churn FROM m),
bounds AS (SELECT CAST(min(tenure) AS DOUBLE) AS lo, CAST(max(tenure) AS DOUBLE) AS hi FROM m),
places AS (SELECT Churn, CASE WHEN hi = lo THEN 0 ELSE least(CAST(floor((tenure - lo) * 36 / (hi - lo)) AS INTEGER), 35) END AS bin
           FROM m, bounds WHERE tenure IS NOT NULL AND Churn IN ('Yes', 'No')),
quartiles AS (SELECT Churn, quantile_cont(MonthlyCharges, 0.25) AS q1, quantile_cont(MonthlyCharges, 0.5) AS median,
                     quantile_cont(MonthlyCharges, 0.75) AS q3 FROM m WHERE Churn IS NOT NULL AND MonthlyCharges IS NOT NULL GROUP BY Churn),
box AS (SELECT Churn, q1, median, q3,
               min(MonthlyCharges) FILTER (WHERE MonthlyCharges >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
               max(MonthlyCharges) FILTER (WHERE MonthlyCharges <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
        FROM quartiles JOIN m USING (Churn) GROUP BY ALL)
SELECT 'kpis' AS panel, x, 'all' AS series, value FROM (UNPIVOT kpis ON COLUMNS(*) INTO NAME x VALUE value)
UNION ALL SELECT 'churn', Churn, 'all', CAST(count(*) AS DOUBLE) FROM m WHERE Churn IS NOT NULL GROUP BY Churn
UNION ALL SELECT panel, x, Churn, n / sum(n) OVER (PARTITION BY panel, x) FROM trait_counts
UNION ALL SELECT 'payment', PaymentMethod, 'all', avg(CASE WHEN Churn = 'Yes' THEN 1.0 ELSE 0.0 END) FROM m WHERE PaymentMethod IS NOT NULL GROUP BY PaymentMethod
UNION ALL SELECT 'services', x, status, avg(CASE WHEN Churn = 'Yes' THEN 1.0 ELSE 0.0 END) FROM services WHERE status IN ('No', 'Yes') GROUP BY x, status
UNION ALL SELECT 'tenure', CAST(bin AS VARCHAR), Churn, CAST(count(*) AS DOUBLE) FROM places GROUP BY bin, Churn
UNION ALL SELECT 'charges', Churn, series, value FROM (UNPIVOT box ON q1, median, q3, lower_whisker, upper_whisker INTO NAME series VALUE value)
