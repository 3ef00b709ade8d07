WITH {{parsed_requests}},
src AS (SELECT * FROM parsed WHERE accepted),
{{score_rows}}
SELECT CAST(date_trunc('hour', CAST(received_at AS TIMESTAMP)) AS TIMESTAMP) AS hour, Risk_Level AS risk_level,
       count(*) AS n
FROM scored GROUP BY 1, 2
