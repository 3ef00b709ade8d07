WITH cells AS (
  SELECT id, 'gender' AS column_name, gender AS value, gender IN ('Female', 'Male') AS ok FROM subscribers
  UNION ALL SELECT id, 'SeniorCitizen', CAST(SeniorCitizen AS VARCHAR), SeniorCitizen IN (0, 1) FROM subscribers
  UNION ALL SELECT id, 'Partner', Partner, Partner IN ('No', 'Yes') FROM subscribers
  UNION ALL SELECT id, 'Dependents', Dependents, Dependents IN ('No', 'Yes') FROM subscribers
  UNION ALL SELECT id, 'tenure', CAST(tenure AS VARCHAR), tenure BETWEEN 0 AND 72 FROM subscribers
  UNION ALL SELECT id, 'PhoneService', PhoneService, PhoneService IN ('No', 'Yes') FROM subscribers
  UNION ALL SELECT id, 'MultipleLines', MultipleLines, MultipleLines IN ('No', 'No phone service', 'Yes') FROM subscribers
  UNION ALL SELECT id, 'InternetService', InternetService, InternetService IN ('DSL', 'Fiber optic', 'No') FROM subscribers
  UNION ALL SELECT id, 'OnlineSecurity', OnlineSecurity, OnlineSecurity IN ('No', 'No internet service', 'Yes') FROM subscribers
  UNION ALL SELECT id, 'OnlineBackup', OnlineBackup, OnlineBackup IN ('No', 'No internet service', 'Yes') FROM subscribers
  UNION ALL SELECT id, 'DeviceProtection', DeviceProtection, DeviceProtection IN ('No', 'No internet service', 'Yes') FROM subscribers
  UNION ALL SELECT id, 'TechSupport', TechSupport, TechSupport IN ('No', 'No internet service', 'Yes') FROM subscribers
  UNION ALL SELECT id, 'StreamingTV', StreamingTV, StreamingTV IN ('No', 'No internet service', 'Yes') FROM subscribers
  UNION ALL SELECT id, 'StreamingMovies', StreamingMovies, StreamingMovies IN ('No', 'No internet service', 'Yes') FROM subscribers
  UNION ALL SELECT id, 'Contract', Contract, Contract IN ('Month-to-month', 'One year', 'Two year') FROM subscribers
  UNION ALL SELECT id, 'PaperlessBilling', PaperlessBilling, PaperlessBilling IN ('No', 'Yes') FROM subscribers
  UNION ALL SELECT id, 'PaymentMethod', PaymentMethod, PaymentMethod IN ('Bank transfer (automatic)', 'Credit card (automatic)', 'Electronic check', 'Mailed check') FROM subscribers
  UNION ALL SELECT id, 'MonthlyCharges', CAST(MonthlyCharges AS VARCHAR), MonthlyCharges BETWEEN 0 AND 120 FROM subscribers
  UNION ALL SELECT id, 'TotalCharges', CAST(TotalCharges AS VARCHAR), TotalCharges BETWEEN 0 AND 10000 FROM subscribers
  UNION ALL SELECT id, 'Churn', Churn, Churn IS NULL OR Churn IN ('Yes', 'No') FROM subscribers)
SELECT id, column_name, value,
       CASE WHEN value IS NULL AND column_name <> 'Churn' THEN 'missing' ELSE 'out_of_domain' END AS reason
FROM cells WHERE (value IS NULL AND column_name <> 'Churn') OR NOT ok
