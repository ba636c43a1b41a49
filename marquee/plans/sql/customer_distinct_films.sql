WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
lwc AS (SELECT l.*, i.film_id, i.store_id FROM loans l JOIN inventory i USING (inventory_id))
SELECT customer_id, count(DISTINCT film_id) AS distinct_films FROM lwc WHERE customer_id IS NOT NULL GROUP BY customer_id
