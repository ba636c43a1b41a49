SELECT film_id, title, length FROM film WHERE length IS NOT NULL ORDER BY length DESC, film_id LIMIT 20
