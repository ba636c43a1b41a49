SELECT i.inventory_id, i.film_id, f.title FROM inventory i JOIN film f USING (film_id) WHERE i.store_id = 1
