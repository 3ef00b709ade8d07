WITH src AS (SELECT * FROM subscribers),
{{score_rows}}
SELECT CAST(row_number() OVER (ORDER BY id NULLS FIRST, tenure NULLS FIRST, TotalCharges NULLS FIRST) AS INTEGER) AS rank,
       id, Prediction, Churn_Probability, Risk_Level, (SELECT count(*) FROM scored) AS n_rows, 24 AS n_cols
FROM scored ORDER BY id NULLS FIRST, tenure NULLS FIRST, TotalCharges NULLS FIRST LIMIT 10
