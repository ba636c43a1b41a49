WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
lwc AS (SELECT l.*, i.film_id, i.store_id FROM loans l JOIN inventory i USING (inventory_id))
, rep AS (SELECT customer_id, film_id FROM lwc WHERE customer_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 3)
SELECT a.customer_id AS customer_id_1, b.customer_id AS customer_id_2, a.film_id, f.title
FROM rep a JOIN rep b ON a.film_id = b.film_id AND a.customer_id <> b.customer_id JOIN film f ON f.film_id = a.film_id
