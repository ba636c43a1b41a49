WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
lwc AS (SELECT l.*, i.film_id, i.store_id FROM loans l JOIN inventory i USING (inventory_id))
, cf AS (SELECT DISTINCT customer_id, film_id FROM lwc WHERE customer_id IS NOT NULL),
pairs AS (SELECT a.customer_id AS c1, b.customer_id AS c2, count(DISTINCT a.film_id) AS n
  FROM cf a JOIN cf b ON a.film_id = b.film_id AND a.customer_id <> b.customer_id GROUP BY ALL HAVING count(DISTINCT a.film_id) > 3)
SELECT c1 AS customer_id_1, x.first_name AS first_name_1, x.last_name AS last_name_1,
  c2 AS customer_id_2, y.first_name AS first_name_2, y.last_name AS last_name_2, n AS films_in_common
FROM pairs JOIN patron x ON x.customer_id = c1 JOIN patron y ON y.customer_id = c2
