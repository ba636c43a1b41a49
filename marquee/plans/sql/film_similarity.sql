WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
lwc AS (SELECT l.*, i.film_id, i.store_id FROM loans l JOIN inventory i USING (inventory_id))
, cf AS (SELECT DISTINCT customer_id, film_id FROM lwc WHERE customer_id IS NOT NULL AND customer_id <> 1),
sz AS (SELECT film_id, count(*) AS n FROM cf GROUP BY film_id),
sh AS (SELECT a.film_id, b.film_id AS other_film_id, count(*) AS shared FROM cf a JOIN cf b ON a.customer_id = b.customer_id AND a.film_id <> b.film_id GROUP BY ALL),
j AS (SELECT sh.*, CAST(shared AS DOUBLE) / (x.n + y.n - shared) AS jaccard FROM sh JOIN sz x ON x.film_id = sh.film_id JOIN sz y ON y.film_id = sh.other_film_id),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY film_id ORDER BY jaccard DESC) AS INTEGER) AS sim_rank FROM j)
SELECT film_id, other_film_id, shared, jaccard, sim_rank FROM r WHERE sim_rank <= 10
