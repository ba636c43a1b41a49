SELECT film_id, count(DISTINCT actor_id) AS actors FROM film_actor GROUP BY film_id HAVING count(DISTINCT actor_id) > 3
