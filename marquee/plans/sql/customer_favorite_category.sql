WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
lwc AS (SELECT l.*, i.film_id, i.store_id FROM loans l JOIN inventory i USING (inventory_id)),
links AS (SELECT DISTINCT film_id, category_id FROM film_category)
, lc AS (SELECT l.customer_id, l.rental_id, c.name FROM lwc l JOIN links k ON k.film_id = l.film_id
  JOIN category c ON c.category_id = k.category_id WHERE l.customer_id IS NOT NULL),
g AS (SELECT customer_id, name, count(*) AS loans FROM lc GROUP BY ALL),
t AS (SELECT l.customer_id, count(DISTINCT l.rental_id) AS total_loans FROM lwc l WHERE l.customer_id IS NOT NULL AND l.film_id IN (SELECT film_id FROM links) GROUP BY ALL)
SELECT g.customer_id, g.name AS category, g.loans, t.total_loans FROM g JOIN t USING (customer_id)
QUALIFY row_number() OVER (PARTITION BY g.customer_id ORDER BY g.loans DESC, g.name) = 1
