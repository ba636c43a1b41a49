WITH credits AS (SELECT DISTINCT actor_id, film_id FROM film_actor)
, q AS (SELECT actor_id FROM credits GROUP BY actor_id HAVING count(*) >= 2)
SELECT f.title, a.first_name, a.last_name FROM credits c JOIN q USING (actor_id) JOIN film f USING (film_id) JOIN actor a USING (actor_id)
