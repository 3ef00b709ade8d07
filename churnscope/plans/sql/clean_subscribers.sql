WITH v AS (SELECT DISTINCT * FROM subscribers),
conflict AS (SELECT id FROM v GROUP BY id HAVING count(*) > 1)
SELECT * FROM v
WHERE id NOT IN (SELECT id FROM conflict)
  AND gender IN ('Female', 'Male') AND SeniorCitizen IN (0, 1)
  AND Partner IN ('No', 'Yes') AND Dependents IN ('No', 'Yes') AND PhoneService IN ('No', 'Yes')
  AND PaperlessBilling IN ('No', 'Yes') AND MultipleLines IN ('No', 'No phone service', 'Yes')
  AND InternetService IN ('DSL', 'Fiber optic', 'No')
  AND OnlineSecurity IN ('No', 'No internet service', 'Yes') AND OnlineBackup IN ('No', 'No internet service', 'Yes')
  AND DeviceProtection IN ('No', 'No internet service', 'Yes') AND TechSupport IN ('No', 'No internet service', 'Yes')
  AND StreamingTV IN ('No', 'No internet service', 'Yes') AND StreamingMovies IN ('No', 'No internet service', 'Yes')
  AND Contract IN ('Month-to-month', 'One year', 'Two year')
  AND PaymentMethod IN ('Bank transfer (automatic)', 'Credit card (automatic)', 'Electronic check', 'Mailed check')
  AND tenure BETWEEN 0 AND 72 AND MonthlyCharges BETWEEN 0 AND 120 AND TotalCharges BETWEEN 0 AND 10000
  AND (Churn IS NULL OR Churn IN ('Yes', 'No'))
