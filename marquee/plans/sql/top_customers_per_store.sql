WITH pay AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1),
sp AS (SELECT p.*, s.store_id FROM pay p JOIN staff s USING (staff_id) JOIN store st ON st.store_id = s.store_id WHERE s.store_id IS NOT NULL)
, p AS (SELECT store_id, customer_id, CAST(sum(amount) AS DECIMAL(15,2)) AS paid FROM sp WHERE customer_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY store_id ORDER BY paid DESC NULLS LAST) AS INTEGER) AS paid_rank FROM p)
SELECT store_id, customer_id, paid, paid_rank FROM r WHERE paid_rank <= 10
