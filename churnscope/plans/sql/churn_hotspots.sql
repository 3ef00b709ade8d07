WITH people AS (
  SELECT row_number() OVER () AS person, CAST(Churn = 'Yes' AS BIGINT) AS churned, [
    'gender=' || gender, 'SeniorCitizen=' || SeniorCitizen, 'Partner=' || Partner,
    'Dependents=' || Dependents, 'PhoneService=' || PhoneService, 'MultipleLines=' || MultipleLines,
    'InternetService=' || InternetService, 'OnlineSecurity=' || OnlineSecurity, 'OnlineBackup=' || OnlineBackup,
    'DeviceProtection=' || DeviceProtection, 'TechSupport=' || TechSupport, 'StreamingTV=' || StreamingTV,
    'StreamingMovies=' || StreamingMovies, 'Contract=' || Contract, 'PaperlessBilling=' || PaperlessBilling,
    'PaymentMethod=' || PaymentMethod,
    'Tenure_bucket=' || CASE WHEN tenure >= 60 THEN 4 WHEN tenure >= 24 THEN 3 WHEN tenure >= 12 THEN 2
                             WHEN tenure >= 6 THEN 1 WHEN tenure >= 0 THEN 0 END] AS traits
  FROM subscribers WHERE Churn IN ('Yes', 'No')),
total AS (SELECT count(*) AS n, sum(churned) / count(*) AS rate FROM people),
held AS (
  SELECT * FROM (SELECT person, churned, unnest(traits) AS trait, unnest(range(17)) AS place FROM people)
  WHERE trait IS NOT NULL),
counted AS (
  SELECT [trait] AS traits, count(*) AS n, sum(churned) AS n_churn FROM held GROUP BY trait
  UNION ALL
  SELECT [a.trait, b.trait], count(*), sum(a.churned)
  FROM held a JOIN held b ON a.person = b.person AND a.place < b.place GROUP BY a.trait, b.trait
  UNION ALL
  SELECT [a.trait, b.trait, c.trait], count(*), sum(a.churned)
  FROM held a JOIN held b ON a.person = b.person AND a.place < b.place
  JOIN held c ON b.person = c.person AND b.place < c.place GROUP BY a.trait, b.trait, c.trait),
segments AS (
  SELECT traits, counted.n, n_churn, n_churn / counted.n AS churn_rate, n_churn / counted.n / rate AS lift
  FROM counted, total WHERE 100 * counted.n >= total.n AND rate > 0)
SELECT array_to_string(traits, ' AND ') AS segment, n, CAST(n_churn AS BIGINT) AS n_churn, churn_rate, lift
FROM segments s
WHERE lift >= 1.5 AND NOT EXISTS (
  SELECT 1 FROM segments w
  WHERE len(w.traits) = len(s.traits) - 1 AND list_has_all(s.traits, w.traits) AND w.churn_rate >= s.churn_rate)
