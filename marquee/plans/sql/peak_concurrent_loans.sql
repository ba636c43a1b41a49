WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
lwc AS (SELECT l.*, i.film_id, i.store_id FROM loans l JOIN inventory i USING (inventory_id))
, ok AS (SELECT * FROM lwc WHERE return_date IS NULL OR return_date > rental_date),
ev AS (SELECT store_id, rental_date AS ts, 1 AS d FROM ok UNION ALL SELECT store_id, return_date, -1 FROM ok WHERE return_date IS NOT NULL),
net AS (SELECT store_id, ts, sum(d) AS d FROM ev GROUP BY ALL),
run AS (SELECT store_id, ts, sum(d) OVER (PARTITION BY store_id ORDER BY ts) AS n FROM net)
SELECT store_id, CAST(max(n) AS BIGINT) AS peak_loans, min(ts) FILTER (WHERE n = mx) AS peak_at
FROM (SELECT *, max(n) OVER (PARTITION BY store_id) AS mx FROM run) GROUP BY store_id
