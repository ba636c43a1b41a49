WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
, o AS (SELECT customer_id, rental_date, lag(rental_date) OVER (PARTITION BY customer_id ORDER BY rental_date) AS prev FROM loans WHERE customer_id IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR datediff('microsecond', prev, rental_date) >= 1800000000 THEN 1 ELSE 0 END)
  OVER (PARTITION BY customer_id ORDER BY rental_date ROWS UNBOUNDED PRECEDING) AS visit FROM o)
SELECT customer_id, min(rental_date) AS visit_start, max(rental_date) AS visit_end, count(*) AS loans FROM s GROUP BY customer_id, visit
