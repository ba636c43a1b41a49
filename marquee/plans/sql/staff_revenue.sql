WITH pay AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1)
SELECT p.staff_id, s.store_id, count(*) AS payments, CAST(sum(p.amount) AS DECIMAL(15,2)) AS amount_total
FROM pay p LEFT JOIN staff s USING (staff_id) GROUP BY p.staff_id, s.store_id
