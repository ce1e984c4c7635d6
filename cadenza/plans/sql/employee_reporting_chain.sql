-- Depth, top manager, direct and all reports of every employee; NULL where the chain of managers loops.
WITH RECURSIVE up(employee_id, ancestor, steps, path) AS (
  SELECT employee_id, employee_id, 0, [employee_id] FROM employee
  UNION ALL
  SELECT u.employee_id, e.reports_to, u.steps + 1, list_append(u.path, e.reports_to)
  FROM up u JOIN employee e ON u.ancestor = e.employee_id
  WHERE e.reports_to IN (SELECT employee_id FROM employee) AND NOT list_contains(u.path, e.reports_to)
), tops AS (
  -- the furthest ancestor reached; it is a root only if its own manager is missing
  SELECT employee_id, arg_max(ancestor, steps) AS top, MAX(steps) AS depth FROM up GROUP BY employee_id
), roots AS (
  SELECT t.employee_id, t.depth, t.top,
         (e.reports_to IS NULL OR e.reports_to NOT IN (SELECT employee_id FROM employee)) AS finite
  FROM tops t JOIN employee e ON t.top = e.employee_id
), below AS (
  SELECT ancestor, COUNT(*) AS all_reports FROM up WHERE steps > 0 GROUP BY ancestor
), direct AS (
  SELECT reports_to, COUNT(*) AS direct_reports FROM employee WHERE reports_to IS NOT NULL GROUP BY reports_to
)
SELECT r.employee_id, CASE WHEN r.finite THEN CAST(r.depth AS INTEGER) END AS depth,
       CASE WHEN r.finite THEN r.top END AS root_id, COALESCE(d.direct_reports, 0) AS direct_reports,
       CASE WHEN r.finite THEN COALESCE(b.all_reports, 0) END AS all_reports
FROM roots r LEFT JOIN below b ON r.employee_id = b.ancestor LEFT JOIN direct d ON r.employee_id = d.reports_to
