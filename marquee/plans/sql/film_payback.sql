WITH l AS (SELECT rental_id, arg_max(inventory_id, last_update) AS inventory_id FROM rental GROUP BY 1),
p AS (SELECT DISTINCT payment_id, rental_id, amount, payment_date FROM payment WHERE rental_id IS NOT NULL),
e AS (SELECT film_id, payment_date, coalesce(amount, 0) AS amount FROM p JOIN l USING (rental_id) JOIN inventory USING (inventory_id)),
r AS (SELECT film_id, payment_date, sum(amount) OVER (PARTITION BY film_id ORDER BY payment_date) AS earned FROM e),
c AS (SELECT film_id, count(*) AS copies, count(*) * any_value(replacement_cost) AS cost FROM film JOIN inventory USING (film_id) GROUP BY film_id)
SELECT film_id, copies, cost, coalesce((SELECT sum(amount) FROM e WHERE e.film_id = c.film_id), 0) AS revenue,
  (SELECT min(payment_date) FROM r WHERE r.film_id = c.film_id AND earned >= cost) AS paid_back_at FROM c
