WITH src AS (SELECT * FROM subscribers),
{{score_rows}}
SELECT id, Prediction, Churn_Label, Churn_Probability, Risk_Level, gender, SeniorCitizen, Partner,
       Dependents, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup,
       DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling,
       PaymentMethod, MonthlyCharges, TotalCharges
FROM scored
