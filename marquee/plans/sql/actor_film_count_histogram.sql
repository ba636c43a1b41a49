WITH n AS (SELECT actor_id, count(DISTINCT film_id) AS number_of_movies FROM film_actor GROUP BY actor_id)
SELECT number_of_movies, count(*) AS actors FROM n GROUP BY number_of_movies
