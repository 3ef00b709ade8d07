WITH src AS (SELECT * FROM subscribers),
{{score_rows}},
tiers(risk_level, ordinal) AS (VALUES ('High', 1), ('Medium', 2), ('Low', 3))
SELECT t.risk_level, t.ordinal, count(s.rid) AS n
FROM tiers t LEFT JOIN scored s ON s.Risk_Level = t.risk_level
GROUP BY t.risk_level, t.ordinal
