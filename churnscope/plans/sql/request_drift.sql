WITH {{parsed_requests}},
levels AS (SELECT client, feature, value FROM (
             SELECT client, CAST(SeniorCitizen AS VARCHAR) AS SeniorCitizen, COLUMNS(['gender', 'Partner', 'Dependents', 'PhoneService', 'MultipleLines', 'InternetService', 'OnlineSecurity', 'OnlineBackup', 'DeviceProtection', 'TechSupport', 'StreamingTV', 'StreamingMovies', 'Contract', 'PaperlessBilling', 'PaymentMethod']) FROM parsed WHERE accepted)
           UNPIVOT (value FOR feature IN (SeniorCitizen, gender, Partner, Dependents, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod))),
base_levels AS (SELECT feature, value FROM (
             SELECT CAST(SeniorCitizen AS VARCHAR) AS SeniorCitizen, COLUMNS(['gender', 'Partner', 'Dependents', 'PhoneService', 'MultipleLines', 'InternetService', 'OnlineSecurity', 'OnlineBackup', 'DeviceProtection', 'TechSupport', 'StreamingTV', 'StreamingMovies', 'Contract', 'PaperlessBilling', 'PaymentMethod']) FROM subscribers)
           UNPIVOT (value FOR feature IN (SeniorCitizen, gender, Partner, Dependents, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod))),
numbers AS (SELECT client, feature, value FROM (
             SELECT client, CAST(tenure AS DOUBLE) AS tenure, MonthlyCharges, TotalCharges FROM parsed WHERE accepted)
           UNPIVOT (value FOR feature IN (tenure, MonthlyCharges, TotalCharges))),
base_numbers AS (SELECT feature, value FROM (SELECT CAST(tenure AS DOUBLE) AS tenure, MonthlyCharges, TotalCharges FROM subscribers)
           UNPIVOT (value FOR feature IN (tenure, MonthlyCharges, TotalCharges))),
clients AS (SELECT DISTINCT client FROM parsed WHERE accepted),
both_sides AS (
  SELECT client, feature, value, 1 AS own, 0 AS base FROM levels
  UNION ALL SELECT client, feature, value, 0, 1 FROM base_levels, clients),
level_counts AS (SELECT client, feature, value, sum(own) AS own, sum(base) AS base FROM both_sides GROUP BY ALL),
level_shares AS (SELECT *, sum(own) OVER w AS n_own, sum(base) OVER w AS n_base FROM level_counts WINDOW w AS (PARTITION BY client, feature)),
number_sides AS (
  SELECT client, feature, value, 1 AS own, 0 AS base FROM numbers
  UNION ALL SELECT client, feature, value, 0, 1 FROM base_numbers, clients),
number_counts AS (SELECT client, feature, value, sum(own) AS own, sum(base) AS base FROM number_sides GROUP BY ALL),
number_shares AS (SELECT *, sum(own) OVER w AS own_up_to, sum(base) OVER w AS base_up_to, sum(own) OVER v AS n_own, sum(base) OVER v AS n_base
  FROM number_counts WINDOW v AS (PARTITION BY client, feature), w AS (PARTITION BY client, feature ORDER BY value))
SELECT client, feature, CAST(any_value(n_own) AS BIGINT) AS n_requests, CAST(any_value(n_base) AS BIGINT) AS n_customers,
       CASE WHEN any_value(n_base) > 0 THEN sum(abs(own / n_own - base / nullif(n_base, 0))) / 2 END AS distance
FROM level_shares GROUP BY client, feature HAVING any_value(n_own) > 0
UNION ALL
SELECT client, feature, CAST(any_value(n_own) AS BIGINT), CAST(any_value(n_base) AS BIGINT),
       CASE WHEN any_value(n_base) > 0 THEN max(abs(own_up_to / n_own - base_up_to / nullif(n_base, 0))) END
FROM number_shares GROUP BY client, feature HAVING any_value(n_own) > 0
