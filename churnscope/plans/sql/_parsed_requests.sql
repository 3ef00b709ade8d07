r AS (SELECT *, TRY_CAST(body AS JSON) AS j FROM score_requests),
o AS (SELECT *, coalesce(j IS NOT NULL AND json_type(j) = 'OBJECT', false) AS is_obj FROM r),
t AS (SELECT *,
         CASE WHEN json_type(j, '$."gender"') = 'VARCHAR' THEN json_extract_string(j, '$."gender"') END AS v_gender,
         CASE WHEN json_type(j, '$."SeniorCitizen"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$."SeniorCitizen"') AS BIGINT) WHEN json_type(j, '$."SeniorCitizen"') = 'DOUBLE' AND CAST(json_extract_string(j, '$."SeniorCitizen"') AS DOUBLE) = floor(CAST(json_extract_string(j, '$."SeniorCitizen"') AS DOUBLE)) THEN TRY_CAST(CAST(json_extract_string(j, '$."SeniorCitizen"') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$."SeniorCitizen"') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$."SeniorCitizen"'), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(json_extract_string(j, '$."SeniorCitizen"')) AS BIGINT) WHEN json_type(j, '$."SeniorCitizen"') = 'BOOLEAN' THEN CASE WHEN CAST(json_extract(j, '$."SeniorCitizen"') AS BOOLEAN) THEN 1 ELSE 0 END END AS v_SeniorCitizen,
         CASE WHEN json_type(j, '$."Partner"') = 'VARCHAR' THEN json_extract_string(j, '$."Partner"') END AS v_Partner,
         CASE WHEN json_type(j, '$."Dependents"') = 'VARCHAR' THEN json_extract_string(j, '$."Dependents"') END AS v_Dependents,
         CASE WHEN json_type(j, '$."tenure"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$."tenure"') AS BIGINT) WHEN json_type(j, '$."tenure"') = 'DOUBLE' AND CAST(json_extract_string(j, '$."tenure"') AS DOUBLE) = floor(CAST(json_extract_string(j, '$."tenure"') AS DOUBLE)) THEN TRY_CAST(CAST(json_extract_string(j, '$."tenure"') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$."tenure"') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$."tenure"'), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(json_extract_string(j, '$."tenure"')) AS BIGINT) WHEN json_type(j, '$."tenure"') = 'BOOLEAN' THEN CASE WHEN CAST(json_extract(j, '$."tenure"') AS BOOLEAN) THEN 1 ELSE 0 END END AS v_tenure,
         CASE WHEN json_type(j, '$."PhoneService"') = 'VARCHAR' THEN json_extract_string(j, '$."PhoneService"') END AS v_PhoneService,
         CASE WHEN json_type(j, '$."MultipleLines"') = 'VARCHAR' THEN json_extract_string(j, '$."MultipleLines"') END AS v_MultipleLines,
         CASE WHEN json_type(j, '$."InternetService"') = 'VARCHAR' THEN json_extract_string(j, '$."InternetService"') END AS v_InternetService,
         CASE WHEN json_type(j, '$."OnlineSecurity"') = 'VARCHAR' THEN json_extract_string(j, '$."OnlineSecurity"') END AS v_OnlineSecurity,
         CASE WHEN json_type(j, '$."OnlineBackup"') = 'VARCHAR' THEN json_extract_string(j, '$."OnlineBackup"') END AS v_OnlineBackup,
         CASE WHEN json_type(j, '$."DeviceProtection"') = 'VARCHAR' THEN json_extract_string(j, '$."DeviceProtection"') END AS v_DeviceProtection,
         CASE WHEN json_type(j, '$."TechSupport"') = 'VARCHAR' THEN json_extract_string(j, '$."TechSupport"') END AS v_TechSupport,
         CASE WHEN json_type(j, '$."StreamingTV"') = 'VARCHAR' THEN json_extract_string(j, '$."StreamingTV"') END AS v_StreamingTV,
         CASE WHEN json_type(j, '$."StreamingMovies"') = 'VARCHAR' THEN json_extract_string(j, '$."StreamingMovies"') END AS v_StreamingMovies,
         CASE WHEN json_type(j, '$."Contract"') = 'VARCHAR' THEN json_extract_string(j, '$."Contract"') END AS v_Contract,
         CASE WHEN json_type(j, '$."PaperlessBilling"') = 'VARCHAR' THEN json_extract_string(j, '$."PaperlessBilling"') END AS v_PaperlessBilling,
         CASE WHEN json_type(j, '$."PaymentMethod"') = 'VARCHAR' THEN json_extract_string(j, '$."PaymentMethod"') END AS v_PaymentMethod,
         CASE WHEN json_type(j, '$."MonthlyCharges"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$."MonthlyCharges"') AS DOUBLE) WHEN json_type(j, '$."MonthlyCharges"') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$."MonthlyCharges"'), '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(json_extract_string(j, '$."MonthlyCharges"')) AS DOUBLE) END AS v_MonthlyCharges,
         CASE WHEN json_type(j, '$."TotalCharges"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$."TotalCharges"') AS DOUBLE) WHEN json_type(j, '$."TotalCharges"') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$."TotalCharges"'), '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(json_extract_string(j, '$."TotalCharges"')) AS DOUBLE) END AS v_TotalCharges
      FROM o),
e AS (SELECT *, CASE WHEN NOT is_obj THEN ['body'] ELSE list_sort(list_filter([CASE WHEN v_gender IS NULL THEN 'gender' END, CASE WHEN v_SeniorCitizen IS NULL THEN 'SeniorCitizen' END, CASE WHEN v_Partner IS NULL THEN 'Partner' END, CASE WHEN v_Dependents IS NULL THEN 'Dependents' END, CASE WHEN v_tenure IS NULL THEN 'tenure' END, CASE WHEN v_PhoneService IS NULL THEN 'PhoneService' END, CASE WHEN v_MultipleLines IS NULL THEN 'MultipleLines' END, CASE WHEN v_InternetService IS NULL THEN 'InternetService' END, CASE WHEN v_OnlineSecurity IS NULL THEN 'OnlineSecurity' END, CASE WHEN v_OnlineBackup IS NULL THEN 'OnlineBackup' END, CASE WHEN v_DeviceProtection IS NULL THEN 'DeviceProtection' END, CASE WHEN v_TechSupport IS NULL THEN 'TechSupport' END, CASE WHEN v_StreamingTV IS NULL THEN 'StreamingTV' END, CASE WHEN v_StreamingMovies IS NULL THEN 'StreamingMovies' END, CASE WHEN v_Contract IS NULL THEN 'Contract' END, CASE WHEN v_PaperlessBilling IS NULL THEN 'PaperlessBilling' END, CASE WHEN v_PaymentMethod IS NULL THEN 'PaymentMethod' END, CASE WHEN v_MonthlyCharges IS NULL THEN 'MonthlyCharges' END, CASE WHEN v_TotalCharges IS NULL THEN 'TotalCharges' END], lambda x: x IS NOT NULL)) END AS error_fields FROM t),
parsed AS (SELECT request_id, received_at, client, customer_id, body, len(error_fields) = 0 AS accepted, error_fields,
       CASE WHEN accepted THEN v_gender END AS gender,
       CASE WHEN accepted THEN v_SeniorCitizen END AS SeniorCitizen,
       CASE WHEN accepted THEN v_Partner END AS Partner,
       CASE WHEN accepted THEN v_Dependents END AS Dependents,
       CASE WHEN accepted THEN v_tenure END AS tenure,
       CASE WHEN accepted THEN v_PhoneService END AS PhoneService,
       CASE WHEN accepted THEN v_MultipleLines END AS MultipleLines,
       CASE WHEN accepted THEN v_InternetService END AS InternetService,
       CASE WHEN accepted THEN v_OnlineSecurity END AS OnlineSecurity,
       CASE WHEN accepted THEN v_OnlineBackup END AS OnlineBackup,
       CASE WHEN accepted THEN v_DeviceProtection END AS DeviceProtection,
       CASE WHEN accepted THEN v_TechSupport END AS TechSupport,
       CASE WHEN accepted THEN v_StreamingTV END AS StreamingTV,
       CASE WHEN accepted THEN v_StreamingMovies END AS StreamingMovies,
       CASE WHEN accepted THEN v_Contract END AS Contract,
       CASE WHEN accepted THEN v_PaperlessBilling END AS PaperlessBilling,
       CASE WHEN accepted THEN v_PaymentMethod END AS PaymentMethod,
       CASE WHEN accepted THEN v_MonthlyCharges END AS MonthlyCharges,
       CASE WHEN accepted THEN v_TotalCharges END AS TotalCharges
       FROM e)
