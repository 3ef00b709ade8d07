WITH src AS (SELECT * FROM subscribers),
{{score_rows}}
SELECT count(*) AS total, count(*) FILTER (WHERE Prediction = 1) AS predicted_churn,
       count(*) - count(*) FILTER (WHERE Prediction = 1) AS predicted_stay,
       coalesce(100.0 * count(*) FILTER (WHERE Prediction = 1) / nullif(count(*), 0), 0.0) AS churn_pct,
       avg(Churn_Probability) AS avg_probability,
       count(*) FILTER (WHERE Risk_Level = 'High') AS high_risk
FROM scored
