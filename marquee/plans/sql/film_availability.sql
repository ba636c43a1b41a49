WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
, out AS (SELECT DISTINCT inventory_id FROM loans WHERE return_date IS NULL)
SELECT i.film_id, f.title, i.store_id, count(*) AS copies, count(*) FILTER (WHERE o.inventory_id IS NULL) AS copies_available,
  count(*) FILTER (WHERE o.inventory_id IS NULL) > 0 AS is_available
FROM inventory i JOIN film f USING (film_id) LEFT JOIN out o ON o.inventory_id = i.inventory_id
WHERE i.store_id = 1 GROUP BY i.film_id, f.title, i.store_id
