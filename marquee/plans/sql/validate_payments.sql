WITH pay AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1)
, r AS (
  SELECT payment_id, 'null_amount' AS reason FROM pay WHERE amount IS NULL
  UNION ALL SELECT payment_id, 'unknown_rental' FROM pay WHERE rental_id IS NOT NULL AND rental_id NOT IN (SELECT rental_id FROM rental)
  UNION ALL SELECT payment_id, 'unknown_staff' FROM pay WHERE staff_id NOT IN (SELECT staff_id FROM staff)
  UNION ALL SELECT payment_id, 'unknown_customer' FROM pay WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM patron)
  UNION ALL SELECT payment_id, 'null_customer' FROM pay WHERE customer_id IS NULL)
SELECT * FROM r
