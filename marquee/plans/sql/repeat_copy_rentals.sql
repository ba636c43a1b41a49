WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT customer_id, inventory_id, count(*) AS number_rentals FROM loans
WHERE customer_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 3
