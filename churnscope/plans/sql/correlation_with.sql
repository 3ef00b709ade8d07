WITH s AS (SELECT CAST(SeniorCitizen AS DOUBLE) AS SeniorCitizen, CAST(tenure AS DOUBLE) AS tenure,
                  MonthlyCharges, TotalCharges FROM subscribers)
SELECT 'SeniorCitizen' AS column_name,
       round_even(regr_sxy(SeniorCitizen, tenure) / nullif(sqrt(regr_sxx(SeniorCitizen, tenure) * regr_syy(SeniorCitizen, tenure)), 0), 4) AS r FROM s
UNION ALL SELECT 'tenure',
       round_even(regr_sxy(tenure, tenure) / nullif(sqrt(regr_sxx(tenure, tenure) * regr_syy(tenure, tenure)), 0), 4) FROM s
UNION ALL SELECT 'MonthlyCharges',
       round_even(regr_sxy(MonthlyCharges, tenure) / nullif(sqrt(regr_sxx(MonthlyCharges, tenure) * regr_syy(MonthlyCharges, tenure)), 0), 4) FROM s
UNION ALL SELECT 'TotalCharges',
       round_even(regr_sxy(TotalCharges, tenure) / nullif(sqrt(regr_sxx(TotalCharges, tenure) * regr_syy(TotalCharges, tenure)), 0), 4) FROM s
