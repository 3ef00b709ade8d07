WITH src AS (SELECT * FROM subscribers),
{{score_rows}}
SELECT row_number() OVER (ORDER BY Churn_Probability DESC, id ASC NULLS LAST) AS rank,
       id, Churn_Label, Risk_Level, Churn_Probability
FROM scored WHERE Churn_Label IN ('Yes') AND Risk_Level IN ('High', 'Medium')
