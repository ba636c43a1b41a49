WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
lwc AS (SELECT l.*, i.film_id, i.store_id FROM loans l JOIN inventory i USING (inventory_id)),
due AS (SELECT l.*, f.rental_duration, l.rental_date + to_days(f.rental_duration) AS due_date FROM lwc l JOIN film f USING (film_id)),
links AS (SELECT DISTINCT film_id, category_id FROM film_category)
SELECT c.name AS category, count(*) AS returned, count(*) FILTER (WHERE d.return_date > d.due_date) AS late,
  count(*) FILTER (WHERE d.return_date > d.due_date) / count(*) AS late_share
FROM due d JOIN links k ON k.film_id = d.film_id JOIN category c ON c.category_id = k.category_id
WHERE d.return_date IS NOT NULL AND d.return_date >= d.rental_date GROUP BY c.name
