WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
lwc AS (SELECT l.*, i.film_id, i.store_id FROM loans l JOIN inventory i USING (inventory_id))
SELECT customer_id, upper(regexp_replace(title, '^\s+|\s+$', '', 'g')) AS title, count(*) AS number_rentals
FROM lwc JOIN film USING (film_id) WHERE customer_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 3
