WITH src AS (SELECT * FROM subscribers),
{{score_rows}}
SELECT CAST(row_number() OVER (ORDER BY Churn_Probability DESC, id ASC) AS INTEGER) AS rank,
       id, Churn_Probability, Risk_Level
FROM scored ORDER BY Churn_Probability DESC, id ASC LIMIT 10
