WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1)
, p AS (SELECT customer_id, sum(amount) AS s FROM pay WHERE customer_id IS NOT NULL GROUP BY customer_id),
l AS (SELECT customer_id, count(*) AS n, min(rental_date) AS a, max(rental_date) AS b FROM loans WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT coalesce(p.customer_id, l.customer_id) AS customer_id, CAST(coalesce(p.s, 0) AS DECIMAL(15,2)) AS total_paid, coalesce(l.n, 0) AS loans,
  l.a AS first_rental, l.b AS last_rental,
  CASE WHEN coalesce(l.n, 0) > 0 THEN CAST(CAST(coalesce(p.s, 0) AS DECIMAL(15,2)) AS DOUBLE) / l.n END AS avg_per_loan
FROM p FULL JOIN l USING (customer_id)
