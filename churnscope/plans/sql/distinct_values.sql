SELECT DISTINCT column_name, value FROM (
  SELECT 'gender' AS column_name, gender AS value FROM subscribers
  UNION ALL SELECT 'Contract', Contract FROM subscribers
  UNION ALL SELECT 'InternetService', InternetService FROM subscribers
  UNION ALL SELECT 'SeniorCitizen', CAST(SeniorCitizen AS VARCHAR) FROM subscribers
) WHERE value IS NOT NULL
