WITH {{parsed_requests}},
src AS (SELECT * FROM parsed),
{{score_rows}}
SELECT request_id, received_at, client,
       CASE WHEN accepted THEN 'scored' ELSE 'rejected' END AS status,
       CASE WHEN accepted THEN Prediction END AS prediction,
       CASE WHEN accepted THEN p END AS churn_probability,
       CASE WHEN accepted THEN Risk_Level END AS risk_level,
       error_fields
FROM scored
