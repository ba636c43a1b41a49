WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
lwc AS (SELECT l.*, i.film_id, i.store_id FROM loans l JOIN inventory i USING (inventory_id)),
pay AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1),
credits AS (SELECT DISTINCT actor_id, film_id FROM film_actor)
, pf AS (SELECT l.film_id, p.amount FROM pay p JOIN lwc l USING (rental_id))
SELECT c.actor_id, a.first_name, a.last_name, count(DISTINCT pf.film_id) AS films, CAST(sum(pf.amount) AS DECIMAL(15,2)) AS revenue
FROM pf JOIN credits c USING (film_id) LEFT JOIN actor a USING (actor_id) GROUP BY ALL
