WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
f AS (SELECT customer_id, min(rental_date) AS first_loan FROM loans WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT p.store_id, CAST(date_trunc('month', p.create_date) AS DATE) AS month, count(*) AS new_patrons,
  count(*) FILTER (WHERE f.first_loan IS NOT NULL AND f.first_loan <= p.create_date + INTERVAL 30 DAY) AS converted,
  count(*) FILTER (WHERE f.first_loan IS NOT NULL AND f.first_loan <= p.create_date + INTERVAL 30 DAY) / count(*) AS conversion_rate
FROM patron p LEFT JOIN f USING (customer_id)
WHERE p.create_date >= (SELECT min(rental_date) FROM loans) AND p.create_date + INTERVAL 30 DAY <= (SELECT max(rental_date) FROM loans)
GROUP BY ALL
