SELECT 'store.city_id->city' AS reference, count(city_id) AS rows_checked, count(*) FILTER (WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM city)) AS orphan_rows FROM store
UNION ALL
SELECT 'store.manager_staff_id->staff' AS reference, count(manager_staff_id) AS rows_checked, count(*) FILTER (WHERE manager_staff_id IS NOT NULL AND manager_staff_id NOT IN (SELECT staff_id FROM staff)) AS orphan_rows FROM store
UNION ALL
SELECT 'staff.store_id->store' AS reference, count(store_id) AS rows_checked, count(*) FILTER (WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store)) AS orphan_rows FROM staff
UNION ALL
SELECT 'patron.store_id->store' AS reference, count(store_id) AS rows_checked, count(*) FILTER (WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store)) AS orphan_rows FROM patron
UNION ALL
SELECT 'patron.city_id->city' AS reference, count(city_id) AS rows_checked, count(*) FILTER (WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM city)) AS orphan_rows FROM patron
UNION ALL
SELECT 'film_category.film_id->film' AS reference, count(film_id) AS rows_checked, count(*) FILTER (WHERE film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM film)) AS orphan_rows FROM film_category
UNION ALL
SELECT 'film_category.category_id->category' AS reference, count(category_id) AS rows_checked, count(*) FILTER (WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM category)) AS orphan_rows FROM film_category
UNION ALL
SELECT 'film_actor.film_id->film' AS reference, count(film_id) AS rows_checked, count(*) FILTER (WHERE film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM film)) AS orphan_rows FROM film_actor
UNION ALL
SELECT 'film_actor.actor_id->actor' AS reference, count(actor_id) AS rows_checked, count(*) FILTER (WHERE actor_id IS NOT NULL AND actor_id NOT IN (SELECT actor_id FROM actor)) AS orphan_rows FROM film_actor
UNION ALL
SELECT 'inventory.film_id->film' AS reference, count(film_id) AS rows_checked, count(*) FILTER (WHERE film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM film)) AS orphan_rows FROM inventory
UNION ALL
SELECT 'inventory.store_id->store' AS reference, count(store_id) AS rows_checked, count(*) FILTER (WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store)) AS orphan_rows FROM inventory
UNION ALL
SELECT 'rental.inventory_id->inventory' AS reference, count(inventory_id) AS rows_checked, count(*) FILTER (WHERE inventory_id IS NOT NULL AND inventory_id NOT IN (SELECT inventory_id FROM inventory)) AS orphan_rows FROM rental
UNION ALL
SELECT 'rental.customer_id->patron' AS reference, count(customer_id) AS rows_checked, count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM patron)) AS orphan_rows FROM rental
UNION ALL
SELECT 'rental.staff_id->staff' AS reference, count(staff_id) AS rows_checked, count(*) FILTER (WHERE staff_id IS NOT NULL AND staff_id NOT IN (SELECT staff_id FROM staff)) AS orphan_rows FROM rental
UNION ALL
SELECT 'payment.rental_id->rental' AS reference, count(rental_id) AS rows_checked, count(*) FILTER (WHERE rental_id IS NOT NULL AND rental_id NOT IN (SELECT rental_id FROM rental)) AS orphan_rows FROM payment
UNION ALL
SELECT 'payment.customer_id->patron' AS reference, count(customer_id) AS rows_checked, count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM patron)) AS orphan_rows FROM payment
UNION ALL
SELECT 'payment.staff_id->staff' AS reference, count(staff_id) AS rows_checked, count(*) FILTER (WHERE staff_id IS NOT NULL AND staff_id NOT IN (SELECT staff_id FROM staff)) AS orphan_rows FROM payment
