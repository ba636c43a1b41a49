WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
, r AS (
  SELECT rental_id, 'unknown_copy' AS reason FROM loans WHERE inventory_id NOT IN (SELECT inventory_id FROM inventory)
  UNION ALL SELECT rental_id, 'null_customer' FROM loans WHERE customer_id IS NULL
  UNION ALL SELECT rental_id, 'unknown_customer' FROM loans WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM patron)
  UNION ALL SELECT rental_id, 'unknown_staff' FROM loans WHERE staff_id NOT IN (SELECT staff_id FROM staff)
  UNION ALL SELECT rental_id, 'return_before_rental' FROM loans WHERE return_date < rental_date)
SELECT * FROM r
