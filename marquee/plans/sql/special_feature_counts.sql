WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
lwc AS (SELECT l.*, i.film_id, i.store_id FROM loans l JOIN inventory i USING (inventory_id))
, ff AS (SELECT DISTINCT film_id, unnest(special_features) AS feature FROM film)
SELECT ff.feature, count(DISTINCT ff.film_id) AS films, count(DISTINCT l.rental_id) AS loans FROM ff LEFT JOIN lwc l USING (film_id) GROUP BY ff.feature
