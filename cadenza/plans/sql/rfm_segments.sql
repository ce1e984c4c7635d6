-- Recency, frequency and spend of each buying customer, each scored 1 to 5 against 2026-01-01.
WITH per AS (
  SELECT i.customer_id,
         CAST(date_diff('day', MAX(CAST(i.invoice_date AS DATE)), DATE '2026-01-01') AS INTEGER) AS recency_days,
         COUNT(*) AS frequency, CAST(COALESCE(SUM(i.total), 0) AS DECIMAL(38,2)) AS monetary
  FROM invoice i JOIN store_customer c ON i.customer_id = c.customer_id
  GROUP BY i.customer_id
), ranked AS (
  SELECT *, RANK() OVER (ORDER BY recency_days DESC) AS rr, RANK() OVER (ORDER BY frequency ASC) AS fr,
         RANK() OVER (ORDER BY monetary ASC) AS mr, COUNT(*) OVER () AS n
  FROM per
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + (5 * (rr - 1)) // n AS INTEGER) AS r_score, CAST(1 + (5 * (fr - 1)) // n AS INTEGER) AS f_score,
       CAST(1 + (5 * (mr - 1)) // n AS INTEGER) AS m_score,
       CAST(1 + (5 * (rr - 1)) // n AS VARCHAR) || CAST(1 + (5 * (fr - 1)) // n AS VARCHAR)
         || CAST(1 + (5 * (mr - 1)) // n AS VARCHAR) AS rfm
FROM ranked
