WITH l AS (SELECT rental_id, arg_max(inventory_id, last_update) AS inventory_id FROM rental GROUP BY 1),
f AS (SELECT film_id, count(DISTINCT rental_id) AS loans, count(DISTINCT store_id) AS stores FROM inventory LEFT JOIN l USING (inventory_id) GROUP BY 1),
g AS (SELECT s.store_id, film.film_id, title, loans, stores, row_number() OVER (PARTITION BY s.store_id ORDER BY loans DESC, film.film_id) AS gap_rank
  FROM store s CROSS JOIN film JOIN f USING (film_id)
  WHERE loans > 0 AND NOT EXISTS (SELECT 1 FROM inventory i WHERE i.store_id = s.store_id AND i.film_id = film.film_id))
SELECT store_id, CAST(gap_rank AS INTEGER) AS gap_rank, film_id, title, loans, stores FROM g WHERE gap_rank <= 20
