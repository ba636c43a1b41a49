WITH k AS (SELECT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS e FROM patron WHERE email IS NOT NULL),
g AS (SELECT e, min(customer_id) AS canonical_id, count(*) AS duplicates FROM k GROUP BY e HAVING count(*) >= 2)
SELECT k.customer_id, g.canonical_id, g.duplicates FROM k JOIN g USING (e) WHERE k.customer_id <> g.canonical_id
