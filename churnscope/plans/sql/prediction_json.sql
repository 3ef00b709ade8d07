WITH {{parsed_requests}},
src AS (SELECT * FROM parsed WHERE accepted),
{{score_rows}}
SELECT request_id,
       CAST(json_object('prediction', Prediction, 'churn_probability', p, 'risk_level', Risk_Level) AS VARCHAR) AS reply
FROM scored
