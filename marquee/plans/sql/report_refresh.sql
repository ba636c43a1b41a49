WITH loan AS (
  SELECT rental_id, inventory_id FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1
), paid AS (
  SELECT rental_id, sum(amount) AS amount
  FROM (SELECT DISTINCT payment_id, rental_id, amount FROM payment) GROUP BY rental_id
)
SELECT film_id, count(*) AS loans, CAST(coalesce(sum(amount), 0) AS DECIMAL(15, 2)) AS revenue
FROM loan JOIN (SELECT DISTINCT inventory_id, film_id FROM inventory) USING (inventory_id) LEFT JOIN paid USING (rental_id)
GROUP BY film_id
