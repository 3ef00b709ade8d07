SELECT count(*) FILTER (WHERE gender IN ('Female', 'Male')
                          AND Contract IN ('Month-to-month', 'One year')
                          AND InternetService IN ('Fiber optic', 'DSL')
                          AND CAST(SeniorCitizen AS VARCHAR) IN ('0', '1')) AS n_match,
       count(*) AS n_total
FROM subscribers
