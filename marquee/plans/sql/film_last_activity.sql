WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
lwc AS (SELECT l.*, i.film_id, i.store_id FROM loans l JOIN inventory i USING (inventory_id))
SELECT upper(regexp_replace(title, '^\s+|\s+$', '', 'g')) AS title, max(rental_date) AS last_rental_date, max(return_date) AS last_return_date, CAST(1 AS BIGINT) AS store_id
FROM lwc JOIN film USING (film_id) GROUP BY 1 HAVING count(*) FILTER (WHERE store_id = 1) > 0
