WITH dated AS (
    SELECT CustomerID, date_trunc('month', InvoiceDate)::DATE AS month, LineRevenue
    FROM ledger_lines WHERE InvoiceDate IS NOT NULL
),
firsts AS (SELECT CustomerID, MIN(month) AS cohort FROM dated GROUP BY CustomerID),
sizes AS (SELECT cohort, COUNT(*) AS size FROM firsts GROUP BY cohort),
months AS (
    SELECT UNNEST(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH))::DATE AS month FROM dated
),
active AS (
    SELECT cohort, month, COUNT(DISTINCT CustomerID) AS customers, SUM(LineRevenue) AS revenue
    FROM dated JOIN firsts USING (CustomerID) GROUP BY cohort, month
)
SELECT strftime(s.cohort, '%Y-%m') AS cohort, date_diff('month', s.cohort, m.month) AS months_since, size AS CohortSize,
       COALESCE(customers, 0) AS Customers, 100.0::DOUBLE * COALESCE(customers, 0) / size AS retention,
       COALESCE(revenue, 0)::DECIMAL(38,4) AS Revenue
FROM sizes s JOIN months m ON m.month >= s.cohort LEFT JOIN active a ON a.cohort = s.cohort AND a.month = m.month
