SELECT count(MonthlyCharges) AS count,
       round_even(avg(MonthlyCharges), 2) AS mean,
       round_even(stddev_samp(MonthlyCharges), 2) AS std,
       round_even(min(MonthlyCharges), 2) AS min,
       round_even(quantile_cont(MonthlyCharges, 0.25), 2) AS q25,
       round_even(quantile_cont(MonthlyCharges, 0.5), 2) AS q50,
       round_even(quantile_cont(MonthlyCharges, 0.75), 2) AS q75,
       round_even(max(MonthlyCharges), 2) AS max,
       round_even(coalesce(avg(MonthlyCharges) FILTER (WHERE Churn = 'Yes'), 0.0), 2) AS mean_churn_yes,
       round_even(coalesce(avg(MonthlyCharges) FILTER (WHERE Churn = 'No'), 0.0), 2) AS mean_churn_no
FROM subscribers
