WITH pay AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1),
geo AS (SELECT p.amount, s.store_id, st.city_id, c.country_id, c.country FROM pay p JOIN staff s USING (staff_id) JOIN store st ON st.store_id = s.store_id JOIN city c ON c.city_id = st.city_id)
SELECT country_id, min(country) AS country, CAST(sum(amount) AS DECIMAL(15,2)) AS revenue, count(DISTINCT store_id) AS stores
FROM geo GROUP BY country_id
