WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1)
, l AS (SELECT staff_id, CAST(date_trunc('month', rental_date) AS DATE) AS month, count(*) AS loans FROM loans GROUP BY ALL),
p AS (SELECT staff_id, CAST(date_trunc('month', payment_date) AS DATE) AS month, count(*) AS payments, sum(amount) AS s FROM pay GROUP BY ALL)
SELECT coalesce(l.staff_id, p.staff_id) AS staff_id, coalesce(l.month, p.month) AS month, coalesce(l.loans, 0) AS loans,
  coalesce(p.payments, 0) AS payments, CAST(coalesce(p.s, 0) AS DECIMAL(15,2)) AS collected
FROM l FULL JOIN p ON l.staff_id = p.staff_id AND l.month = p.month
