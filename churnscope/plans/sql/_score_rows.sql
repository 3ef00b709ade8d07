m AS (SELECT * FROM model_versions WHERE status = 'active'),
prep AS (SELECT DISTINCT p.step, p.column_name, p.level, p.position, p.center, p.scale
         FROM feature_prep p JOIN m USING (model_id)),
nodes AS (SELECT DISTINCT n.tree_id, n.node_id, n.feature, n.threshold, n.yes_node, n.no_node,
                 n.missing_node, n.leaf FROM tree_nodes n JOIN m USING (model_id)),
c AS (SELECT row_number() OVER () AS rid, * FROM src),
cat AS (
  SELECT rid, 'Partner' AS column_name, Partner AS v FROM c
  UNION ALL SELECT rid, 'Dependents', Dependents FROM c
  UNION ALL SELECT rid, 'PhoneService', PhoneService FROM c
  UNION ALL SELECT rid, 'MultipleLines', MultipleLines FROM c
  UNION ALL SELECT rid, 'InternetService', InternetService FROM c
  UNION ALL SELECT rid, 'OnlineSecurity', OnlineSecurity FROM c
  UNION ALL SELECT rid, 'OnlineBackup', OnlineBackup FROM c
  UNION ALL SELECT rid, 'DeviceProtection', DeviceProtection FROM c
  UNION ALL SELECT rid, 'TechSupport', TechSupport FROM c
  UNION ALL SELECT rid, 'StreamingTV', StreamingTV FROM c
  UNION ALL SELECT rid, 'StreamingMovies', StreamingMovies FROM c
  UNION ALL SELECT rid, 'Contract', Contract FROM c
  UNION ALL SELECT rid, 'PaymentMethod', PaymentMethod FROM c
  UNION ALL SELECT rid, 'gender', gender FROM c
  UNION ALL SELECT rid, 'PaperlessBilling', PaperlessBilling FROM c
  UNION ALL SELECT rid, 'Tenure_bucket',
         CAST(CASE WHEN tenure >= 60 THEN 4 WHEN tenure >= 24 THEN 3 WHEN tenure >= 12 THEN 2
                   WHEN tenure >= 6 THEN 1 WHEN tenure >= 0 THEN 0 END AS VARCHAR) FROM c),
num AS (
  SELECT rid, 'MonthlyCharges' AS column_name, MonthlyCharges AS x FROM c
  UNION ALL SELECT rid, 'TotalCharges', TotalCharges FROM c),
feat AS (
  SELECT cat.rid, p.column_name || '_' || p.level AS name,
         CASE WHEN cat.v = p.level THEN 1.0 ELSE 0.0 END AS x
  FROM cat JOIN prep p ON p.column_name = cat.column_name
  WHERE p.step = 'onehot' AND p.position IS NOT NULL
  UNION ALL
  SELECT num.rid, num.column_name,
         (CASE WHEN EXISTS (SELECT 1 FROM prep l WHERE l.step = 'log' AND l.column_name = num.column_name)
               THEN CASE WHEN num.x > -1 THEN ln(1 + num.x) END ELSE num.x END - s.center) / s.scale
  FROM num JOIN prep s ON s.column_name = num.column_name AND s.step = 'scale'),
walk AS (
  WITH RECURSIVE w(rid, tree_id, node_id) AS (
    SELECT c.rid, t.tree_id, 0 FROM c, (SELECT DISTINCT tree_id FROM nodes) t
    UNION ALL
    SELECT w.rid, w.tree_id,
           CASE WHEN f.rid IS NOT NULL AND f.x IS NULL THEN n.missing_node WHEN coalesce(f.x, 0.0) < n.threshold THEN n.yes_node ELSE n.no_node END
    FROM w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
    LEFT JOIN feat f ON f.rid = w.rid AND f.name = n.feature
    WHERE n.feature IS NOT NULL)
  SELECT w.rid, sum(n.leaf) AS leaves FROM w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.feature IS NULL GROUP BY w.rid),
probs AS (SELECT c.*, 1.0 / (1.0 + exp(-((SELECT base_margin FROM m) + coalesce(walk.leaves, 0.0)))) AS p
          FROM c LEFT JOIN walk USING (rid)),
scored AS (
  SELECT *, CAST(CASE WHEN p >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS Prediction,
         CASE WHEN p >= 0.5 THEN 'Yes' ELSE 'No' END AS Churn_Label,
         round_even(p, 4) AS Churn_Probability,
         CASE WHEN p >= 0.8 THEN 'High' WHEN p >= 0.5 THEN 'Medium' ELSE 'Low' END AS Risk_Level
  FROM probs)
