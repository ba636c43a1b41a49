SELECT 'city' AS table_name, (SELECT count(*) FROM city) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM city)) AS rows_written
UNION ALL
SELECT 'category' AS table_name, (SELECT count(*) FROM category) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM category)) AS rows_written
UNION ALL
SELECT 'store' AS table_name, (SELECT count(*) FROM store) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM store)) AS rows_written
UNION ALL
SELECT 'staff' AS table_name, (SELECT count(*) FROM staff) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM staff)) AS rows_written
UNION ALL
SELECT 'patron' AS table_name, (SELECT count(*) FROM patron) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM patron)) AS rows_written
UNION ALL
SELECT 'actor' AS table_name, (SELECT count(*) FROM actor) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM actor)) AS rows_written
UNION ALL
SELECT 'film' AS table_name, (SELECT count(*) FROM film) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM film)) AS rows_written
UNION ALL
SELECT 'inventory' AS table_name, (SELECT count(*) FROM inventory) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory)) AS rows_written
UNION ALL
SELECT 'film_category', (SELECT count(*) FROM film_category), (SELECT count(*) FROM (SELECT DISTINCT film_id, category_id FROM film_category))
UNION ALL
SELECT 'film_actor', (SELECT count(*) FROM film_actor), (SELECT count(*) FROM (SELECT DISTINCT actor_id, film_id FROM film_actor))
UNION ALL
SELECT 'rental', (SELECT count(*) FROM rental), (SELECT count(DISTINCT rental_id) FROM rental)
UNION ALL
SELECT 'payment', (SELECT count(*) FROM payment), (SELECT count(DISTINCT payment_id) FROM payment)
