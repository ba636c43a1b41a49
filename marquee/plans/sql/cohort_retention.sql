WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
, a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', rental_date) AS DATE) AS month FROM loans WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(month) AS cohort FROM a GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort)
SELECT f.cohort, CAST(datediff('month', f.cohort, a.month) AS INTEGER) AS months_since, count(*) AS active, s.cohort_size
FROM a JOIN f USING (customer_id) JOIN s USING (cohort) GROUP BY ALL
