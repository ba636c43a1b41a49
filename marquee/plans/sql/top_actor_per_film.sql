WITH credits AS (SELECT DISTINCT actor_id, film_id FROM film_actor)
, n AS (SELECT actor_id, count(*) AS number_of_movies FROM credits GROUP BY actor_id),
r AS (SELECT c.film_id, c.actor_id, n.number_of_movies, rank() OVER (PARTITION BY c.film_id ORDER BY n.number_of_movies DESC) AS rk
  FROM credits c JOIN n USING (actor_id))
SELECT r.film_id, r.actor_id, a.first_name, a.last_name, r.number_of_movies FROM r JOIN actor a USING (actor_id) WHERE rk = 1
