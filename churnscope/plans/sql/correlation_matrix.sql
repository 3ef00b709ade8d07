WITH s AS (SELECT CAST(SeniorCitizen AS DOUBLE) AS SeniorCitizen, CAST(tenure AS DOUBLE) AS tenure,
                  MonthlyCharges, TotalCharges FROM subscribers),
     names(name) AS (VALUES ('SeniorCitizen'), ('tenure'), ('MonthlyCharges'), ('TotalCharges')),
     l AS (SELECT x.name AS x, y.name AS y, s.* FROM s, names x, names y)
SELECT x, y, round_even(regr_sxy(yv, xv) / nullif(sqrt(regr_sxx(yv, xv) * regr_syy(yv, xv)), 0), 4) AS r
FROM (SELECT x, y,
             CASE x WHEN 'SeniorCitizen' THEN SeniorCitizen WHEN 'tenure' THEN tenure
                    WHEN 'MonthlyCharges' THEN MonthlyCharges ELSE TotalCharges END AS xv,
             CASE y WHEN 'SeniorCitizen' THEN SeniorCitizen WHEN 'tenure' THEN tenure
                    WHEN 'MonthlyCharges' THEN MonthlyCharges ELSE TotalCharges END AS yv
      FROM l)
GROUP BY x, y
