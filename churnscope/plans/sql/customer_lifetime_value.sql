WITH input AS (
{{clean_subscribers}}
), labelled AS (SELECT * FROM input WHERE Churn IS NOT NULL),
months AS (SELECT DISTINCT Contract, v FROM labelled, range(0, 73) AS t(v)),
factors AS (
  SELECT m.Contract, v, 1 - coalesce(count(*) FILTER (WHERE tenure = v AND Churn = 'Yes') / nullif(count(*) FILTER (WHERE tenure >= v), 0), 0) AS f
  FROM months m JOIN labelled l ON l.Contract = m.Contract GROUP BY m.Contract, v),
stayed AS (SELECT Contract, v, product(f) OVER (PARTITION BY Contract ORDER BY v) AS s FROM factors)
SELECT id, l.Contract, tenure, coalesce(sum(b.s) / any_value(a.s), 0) AS expected_months,
       coalesce(sum(b.s) / any_value(a.s), 0) * any_value(MonthlyCharges) AS lifetime_value
FROM labelled l JOIN stayed a ON a.Contract = l.Contract AND a.v = tenure LEFT JOIN stayed b ON b.Contract = l.Contract AND b.v > tenure
WHERE Churn = 'No' GROUP BY id, l.Contract, tenure
