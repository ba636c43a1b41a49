WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1)
, p AS (SELECT rental_id, sum(amount) AS s FROM pay WHERE rental_id IS NOT NULL GROUP BY rental_id)
SELECT l.rental_id, l.rental_date, l.return_date, l.customer_id, l.staff_id, l.inventory_id, i.film_id, i.store_id, f.title,
  CAST(p.s AS DECIMAL(15,2)) AS amount_paid, CAST(floor(datediff('microsecond', l.rental_date, l.return_date) / 86400000000) AS BIGINT) AS days_out,
  CAST(date_trunc('month', l.rental_date) AS DATE) AS rental_month
FROM loans l LEFT JOIN inventory i USING (inventory_id) LEFT JOIN film f ON f.film_id = i.film_id LEFT JOIN p USING (rental_id)
