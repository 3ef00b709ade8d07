WITH d AS (SELECT DISTINCT conv_id, turn, role, content FROM chat_messages),
r AS (SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn DESC) AS rn FROM d)
SELECT conv_id, turn, role, content FROM r WHERE rn <= 40
