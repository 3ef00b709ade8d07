WITH {{parsed_requests}},
src AS (SELECT * FROM parsed WHERE accepted AND client = 'assistant-tool'),
{{score_rows}}
SELECT request_id, CASE WHEN p >= 0.5 THEN 'CHURN' ELSE 'STAY' END AS prediction,
       round_even(100.0 * p, 2) AS churn_probability, Risk_Level AS risk_level,
       {'gender': gender, 'tenure': tenure, 'InternetService': InternetService, 'Contract': Contract,
        'MonthlyCharges': MonthlyCharges, 'PaymentMethod': PaymentMethod} AS input_summary
FROM scored
