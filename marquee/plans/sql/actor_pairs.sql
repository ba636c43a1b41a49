WITH credits AS (SELECT DISTINCT actor_id, film_id FROM film_actor)
SELECT a.actor_id AS actor_id_1, x.first_name AS first_name_1, x.last_name AS last_name_1,
  b.actor_id AS actor_id_2, y.first_name AS first_name_2, y.last_name AS last_name_2, count(DISTINCT a.film_id) AS films_together
FROM credits a JOIN credits b ON a.film_id = b.film_id AND a.actor_id < b.actor_id
JOIN actor x ON x.actor_id = a.actor_id JOIN actor y ON y.actor_id = b.actor_id
GROUP BY ALL ORDER BY actor_id_1, actor_id_2
