WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
lwc AS (SELECT l.*, i.film_id, i.store_id FROM loans l JOIN inventory i USING (inventory_id)),
pay AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1)
, p AS (SELECT rental_id, sum(amount) AS s FROM pay WHERE rental_id IS NOT NULL GROUP BY rental_id)
SELECT l.rental_id, l.film_id, f.rental_rate, CAST(coalesce(p.s, 0) AS DECIMAL(15,2)) AS paid,
  CAST(f.rental_rate - coalesce(p.s, 0) AS DECIMAL(16,2)) AS shortfall
FROM lwc l JOIN film f USING (film_id) LEFT JOIN p USING (rental_id) WHERE coalesce(p.s, 0) < f.rental_rate
