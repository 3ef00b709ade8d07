SELECT PaymentMethod AS value, count(*) AS n, sum(TotalCharges) AS total
FROM subscribers WHERE PaymentMethod IS NOT NULL GROUP BY PaymentMethod
