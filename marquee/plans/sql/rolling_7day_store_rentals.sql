WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
lwc AS (SELECT l.*, i.film_id, i.store_id FROM loans l JOIN inventory i USING (inventory_id))
, d AS (SELECT store_id, CAST(rental_date AS DATE) AS day, count(*) AS n FROM lwc GROUP BY ALL),
span AS (SELECT store_id, min(day) AS a, max(day) AS b FROM d GROUP BY store_id),
cal AS (SELECT store_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
f AS (SELECT cal.store_id, cal.day, coalesce(d.n, 0) AS loans FROM cal LEFT JOIN d USING (store_id, day))
SELECT store_id, day, loans, CAST(sum(loans) OVER (PARTITION BY store_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS loans_7d FROM f
