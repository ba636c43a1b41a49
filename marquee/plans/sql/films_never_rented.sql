SELECT f.film_id, f.title, (SELECT count(*) FROM inventory i WHERE i.film_id = f.film_id) AS copies FROM film f
WHERE f.film_id NOT IN (SELECT i.film_id FROM inventory i JOIN rental r USING (inventory_id))
