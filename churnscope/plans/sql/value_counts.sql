SELECT PaymentMethod AS value, count(*) AS n,
       count(*) / (SELECT count(PaymentMethod) FROM subscribers) AS share,
       (SELECT count(*) FROM subscribers) AS total_records
FROM subscribers WHERE PaymentMethod IS NOT NULL GROUP BY PaymentMethod
