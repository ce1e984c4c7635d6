-- Own revenue of each employee's customers, rolled up through the reporting tree; NULL where the chain loops.
WITH RECURSIVE up(employee_id, ancestor, steps, path) AS (
  SELECT employee_id, employee_id, 0, [employee_id] FROM employee
  UNION ALL
  SELECT u.employee_id, e.reports_to, u.steps + 1, list_append(u.path, e.reports_to)
  FROM up u JOIN employee e ON u.ancestor = e.employee_id
  WHERE e.reports_to IN (SELECT employee_id FROM employee) AND NOT list_contains(u.path, e.reports_to)
), tops AS (
  SELECT employee_id, arg_max(ancestor, steps) AS top FROM up GROUP BY employee_id
), finite AS (
  SELECT t.employee_id FROM tops t JOIN employee e ON t.top = e.employee_id
  WHERE e.reports_to IS NULL OR e.reports_to NOT IN (SELECT employee_id FROM employee)
), own AS (
  SELECT e.employee_id, CAST(COALESCE(SUM(i.total), 0) AS DECIMAL(38,2)) AS own_revenue
  FROM employee e LEFT JOIN store_customer c ON c.support_rep_id = e.employee_id
  LEFT JOIN invoice i ON i.customer_id = c.customer_id
  GROUP BY e.employee_id
), team AS (
  SELECT u.ancestor AS employee_id, SUM(o.own_revenue) AS team_revenue, COUNT(*) - 1 AS team_size
  FROM up u JOIN own o ON u.employee_id = o.employee_id
  WHERE u.employee_id IN (SELECT employee_id FROM finite)
  GROUP BY u.ancestor
)
SELECT o.employee_id, o.own_revenue,
       CASE WHEN o.employee_id IN (SELECT employee_id FROM finite) THEN CAST(t.team_revenue AS DECIMAL(38,2)) END
         AS team_revenue,
       CASE WHEN o.employee_id IN (SELECT employee_id FROM finite) THEN CAST(t.team_size AS BIGINT) END AS team_size
FROM own o LEFT JOIN team t ON o.employee_id = t.employee_id
