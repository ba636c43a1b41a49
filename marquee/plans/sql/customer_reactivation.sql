WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
o AS (SELECT customer_id, rental_date, lag(rental_date) OVER (PARTITION BY customer_id ORDER BY rental_date) AS prev
  FROM loans WHERE customer_id IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR datediff('microsecond', prev, rental_date) >= 90 * 86400000000 THEN 1 ELSE 0 END)
  OVER (PARTITION BY customer_id ORDER BY rental_date ROWS UNBOUNDED PRECEDING) AS spell FROM o),
g AS (SELECT customer_id, spell, min(rental_date) AS a, max(rental_date) AS b, count(*) AS n FROM s GROUP BY ALL),
r AS (SELECT *, lag(b) OVER (PARTITION BY customer_id ORDER BY spell) AS lapsed_from FROM g)
SELECT customer_id, lapsed_from, a AS returned_at, datediff('microsecond', lapsed_from, a) / 86400000000.0 AS gap_days, n AS loans_after
FROM r WHERE lapsed_from IS NOT NULL
