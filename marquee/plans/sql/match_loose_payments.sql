WITH loan AS (
  SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1
), visit AS (
  SELECT customer_id, rental_id, rental_date AS at FROM loan
  UNION ALL SELECT customer_id, rental_id, return_date FROM loan WHERE return_date IS NOT NULL
), loose AS (
  SELECT DISTINCT payment_id, customer_id, payment_date FROM payment WHERE rental_id IS NULL
)
SELECT payment_id, visit.rental_id AS matched_rental_id, visit.at AS visit_time
FROM loose LEFT JOIN visit ON visit.customer_id = loose.customer_id AND visit.at <= payment_date AND loose.customer_id <> 1
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY visit.at DESC NULLS LAST, visit.rental_id DESC) = 1
