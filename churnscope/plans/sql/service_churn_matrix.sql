WITH l AS (
  SELECT 'OnlineSecurity' AS service, OnlineSecurity AS status, Churn FROM subscribers
  UNION ALL SELECT 'OnlineBackup', OnlineBackup, Churn FROM subscribers
  UNION ALL SELECT 'DeviceProtection', DeviceProtection, Churn FROM subscribers
  UNION ALL SELECT 'TechSupport', TechSupport, Churn FROM subscribers
  UNION ALL SELECT 'StreamingTV', StreamingTV, Churn FROM subscribers
  UNION ALL SELECT 'StreamingMovies', StreamingMovies, Churn FROM subscribers)
SELECT service,
       avg(CASE WHEN Churn = 'Yes' THEN 1.0 ELSE 0.0 END) FILTER (WHERE status = 'No') AS rate_no,
       avg(CASE WHEN Churn = 'Yes' THEN 1.0 ELSE 0.0 END) FILTER (WHERE status = 'Yes') AS rate_yes
FROM l WHERE status IN ('No', 'Yes') GROUP BY service
