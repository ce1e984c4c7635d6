WITH sales AS (
  SELECT customer_id, min(invoice_date)::date AS f, max(invoice_date)::date AS l, sum(total) AS s FROM invoice GROUP BY 1
), joined AS (
  SELECT signed_up_at::date AS d, channel, f, l, s FROM customer_signup LEFT JOIN sales USING (customer_id)
)
SELECT date_trunc('month', d)::date AS signup_month, channel, count(*) AS signups, count(f) AS buyers,
       count(*) FILTER (f - d <= 180) AS converted, count(*) FILTER (f < d) AS guests, coalesce(sum(s), 0) AS revenue,
       avg(greatest(d, l) - least(d, f)) FILTER (f IS NOT NULL) AS avg_tenure_days
FROM joined GROUP BY 1, 2
