WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
lwc AS (SELECT l.*, i.film_id, i.store_id FROM loans l JOIN inventory i USING (inventory_id))
, m AS (SELECT CAST(date_trunc('month', rental_date) AS DATE) AS month, film_id, count(*) AS loans FROM lwc GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY loans DESC) AS INTEGER) AS month_rank FROM m)
SELECT a.month, a.film_id, a.loans, a.month_rank, b.month_rank AS prev_rank FROM r a
LEFT JOIN r b ON b.film_id = a.film_id AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
