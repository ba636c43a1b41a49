WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
lwc AS (SELECT l.*, i.film_id, i.store_id FROM loans l JOIN inventory i USING (inventory_id)),
pay AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1),
links AS (SELECT DISTINCT film_id, category_id FROM film_category)
, r AS (SELECT l.store_id, c.name AS category, CAST(sum(p.amount) AS DECIMAL(15,2)) AS revenue
  FROM pay p JOIN lwc l USING (rental_id) JOIN links k ON k.film_id = l.film_id JOIN category c ON c.category_id = k.category_id GROUP BY ALL)
SELECT store_id, category, revenue, CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY store_id) AS DOUBLE) AS share FROM r
