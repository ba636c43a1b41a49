WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
lwc AS (SELECT l.*, i.film_id, i.store_id FROM loans l JOIN inventory i USING (inventory_id))
SELECT store_id, CAST(isodow(rental_date) AS INTEGER) AS weekday, CAST(hour(rental_date) AS INTEGER) AS hour, count(*) AS loans FROM lwc GROUP BY ALL
