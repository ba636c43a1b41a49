WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT customer_id, count(*) AS loans, count(return_date) AS returned_loans, max(rental_date) AS last_rental_date,
  max(return_date) AS last_return_date FROM loans WHERE customer_id IS NOT NULL GROUP BY customer_id
