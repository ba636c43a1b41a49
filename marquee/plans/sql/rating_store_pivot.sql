WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
lwc AS (SELECT l.*, i.film_id, i.store_id FROM loans l JOIN inventory i USING (inventory_id))
SELECT store_id, count(*) FILTER (WHERE rating = 'G') AS g, count(*) FILTER (WHERE rating = 'PG') AS pg,
  count(*) FILTER (WHERE rating = 'PG-13') AS pg_13, count(*) FILTER (WHERE rating = 'R') AS r, count(*) FILTER (WHERE rating = 'NC-17') AS nc_17,
  count(*) FILTER (WHERE rating IS NULL OR rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')) AS unrated
FROM lwc JOIN film USING (film_id) GROUP BY store_id
