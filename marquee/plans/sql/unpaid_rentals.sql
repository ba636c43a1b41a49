WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT rental_id, customer_id, rental_date, return_date FROM loans
WHERE rental_id NOT IN (SELECT rental_id FROM payment WHERE rental_id IS NOT NULL)
