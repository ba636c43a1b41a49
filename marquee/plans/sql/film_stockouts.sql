WITH l AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
o AS (SELECT store_id, film_id, inventory_id, rental_date AS a, coalesce(return_date, TIMESTAMP '9999-01-01') AS b
  FROM l JOIN inventory USING (inventory_id) WHERE return_date IS NULL OR return_date > rental_date),
c AS (SELECT store_id, film_id, count(*) AS copies FROM inventory GROUP BY ALL),
ticks AS (SELECT store_id, film_id, a AS ts FROM o UNION SELECT store_id, film_id, b FROM o),
spans AS (SELECT *, lead(ts) OVER (PARTITION BY store_id, film_id ORDER BY ts) AS nxt FROM ticks),
away AS (SELECT s.store_id, s.film_id, s.ts, s.nxt FROM spans s JOIN o ON o.store_id = s.store_id AND o.film_id = s.film_id AND o.a <= s.ts AND o.b > s.ts
  JOIN c ON c.store_id = s.store_id AND c.film_id = s.film_id GROUP BY ALL HAVING count(DISTINCT inventory_id) = any_value(copies)),
part AS (SELECT store_id, film_id, greatest(ts, TIMESTAMP '2023-01-01') AS a, least(nxt, TIMESTAMP '2025-01-01') AS b FROM away),
steps AS (SELECT *, lag(b) OVER (PARTITION BY store_id, film_id ORDER BY a) AS prev FROM part WHERE a < b)
SELECT store_id, film_id, copies, count(a) FILTER (WHERE prev IS NULL OR prev < a) AS stockouts,
  coalesce(sum(date_diff('microsecond', a, b)) / 3600000000.0, 0) AS hours_without
FROM c LEFT JOIN steps USING (store_id, film_id) GROUP BY store_id, film_id, copies
