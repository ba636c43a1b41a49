WITH k AS (SELECT *, coalesce(nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), ''), 'alone ' || customer_id) AS person FROM patron),
g AS (SELECT customer_id AS old_id, min(customer_id) OVER (PARTITION BY person) AS customer_id, count(*) OVER (PARTITION BY person) AS records,
  min(create_date) OVER (PARTITION BY person) AS first_registered, first_name, last_name, store_id, active,
  row_number() OVER (PARTITION BY person ORDER BY create_date DESC, customer_id DESC) AS newest FROM k),
l AS (SELECT arg_max(customer_id, last_update) AS old_id FROM (SELECT rental_id, coalesce(customer_id, -1) AS customer_id, last_update FROM rental) GROUP BY rental_id),
n AS (SELECT g.customer_id, count(*) AS loans FROM l JOIN g USING (old_id) GROUP BY 1),
p AS (SELECT g.customer_id, sum(amount) AS paid FROM (SELECT DISTINCT payment_id, customer_id AS old_id, amount FROM payment) JOIN g USING (old_id) GROUP BY 1)
SELECT customer_id, records, first_name, last_name, store_id, active, first_registered, coalesce(loans, 0) AS loans, coalesce(paid, 0) AS paid
FROM g LEFT JOIN n USING (customer_id) LEFT JOIN p USING (customer_id) WHERE newest = 1
