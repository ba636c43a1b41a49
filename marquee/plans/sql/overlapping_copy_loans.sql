WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
, p AS (SELECT * FROM loans WHERE return_date IS NULL OR return_date > rental_date)
SELECT a.inventory_id, a.rental_id AS rental_id_1, b.rental_id AS rental_id_2 FROM p a JOIN p b ON a.inventory_id = b.inventory_id
AND a.rental_id < b.rental_id AND (a.return_date IS NULL OR b.rental_date < a.return_date) AND (b.return_date IS NULL OR a.rental_date < b.return_date)
