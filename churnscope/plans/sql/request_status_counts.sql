WITH {{parsed_requests}},
src AS (SELECT * FROM parsed),
{{score_rows}}
SELECT client, count(*) AS n_total, count(*) FILTER (WHERE accepted) AS n_scored,
       count(*) FILTER (WHERE NOT accepted) AS n_rejected,
       count(*) FILTER (WHERE accepted AND Risk_Level = 'High') AS n_high
FROM scored GROUP BY client
