WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
lwc AS (SELECT l.*, i.film_id, i.store_id FROM loans l JOIN inventory i USING (inventory_id)),
due AS (SELECT l.*, f.rental_duration, l.rental_date + to_days(f.rental_duration) AS due_date FROM lwc l JOIN film f USING (film_id))
SELECT rental_id, customer_id, film_id, store_id, due_date,
  CAST(floor(datediff('microsecond', due_date, TIMESTAMP '2025-01-15 00:00:00') / 86400000000) AS BIGINT) AS days_overdue
FROM due WHERE return_date IS NULL AND rental_date <= TIMESTAMP '2025-01-15 00:00:00' AND due_date < TIMESTAMP '2025-01-15 00:00:00'
