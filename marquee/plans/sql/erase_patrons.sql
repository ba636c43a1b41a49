WITH named AS (
  SELECT customer_id, create_date AS seen, 0 AS rental, 0 AS payment FROM patron
  UNION ALL SELECT customer_id, greatest(rental_date, coalesce(return_date, rental_date)), 1, 0 FROM rental
  UNION ALL SELECT customer_id, payment_date, 0, 1 FROM payment
), still_out AS (
  SELECT customer_id FROM (
    SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1
  ) WHERE return_date IS NULL AND customer_id IS NOT NULL
)
SELECT customer_id, max(seen) AS last_activity, sum(rental)::BIGINT AS rental_rows, sum(payment)::BIGINT AS payment_rows
FROM named WHERE customer_id IN (SELECT customer_id FROM patron) AND customer_id NOT IN (SELECT customer_id FROM still_out)
GROUP BY customer_id HAVING max(seen) < TIMESTAMP '2025-01-15 00:00:00' - INTERVAL 365 DAY
