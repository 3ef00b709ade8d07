WITH {{parsed_requests}},
src AS (SELECT * FROM parsed WHERE accepted AND customer_id IS NOT NULL),
{{score_rows}},
firsts AS (
  SELECT customer_id, request_id, received_at, Risk_Level AS tier FROM scored
  QUALIFY row_number() OVER (PARTITION BY customer_id, request_id ORDER BY received_at, p DESC) = 1),
steps AS (
  SELECT *, lag(tier) OVER (PARTITION BY customer_id ORDER BY received_at, request_id) AS old_risk FROM firsts)
SELECT customer_id, request_id, received_at AS changed_at, old_risk, tier AS new_risk
FROM steps WHERE old_risk <> tier
