WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
lwc AS (SELECT l.*, i.film_id, i.store_id FROM loans l JOIN inventory i USING (inventory_id))
, h AS (SELECT store_id, datediff('microsecond', rental_date, return_date) / 3600000000.0 AS v FROM lwc
  WHERE return_date IS NOT NULL AND return_date >= rental_date),
r AS (SELECT store_id, v, row_number() OVER (PARTITION BY store_id ORDER BY v) AS rn, count(*) OVER (PARTITION BY store_id) AS n FROM h)
SELECT store_id, max(n) AS returned, max(v) FILTER (WHERE rn = greatest(1, (50 * n + 99) // 100)) AS p50_hours,
  max(v) FILTER (WHERE rn = greatest(1, (90 * n + 99) // 100)) AS p90_hours FROM r GROUP BY store_id
