WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1)
, pc AS (SELECT p.customer_id, c.country_id, c.country FROM patron p JOIN city c USING (city_id))
SELECT country_id, min(country) AS country, count(*) AS patrons,
  coalesce((SELECT count(*) FROM loans l JOIN pc x USING (customer_id) WHERE x.country_id = g.country_id), 0) AS loans,
  CAST(coalesce((SELECT sum(amount) FROM pay y JOIN pc x USING (customer_id) WHERE x.country_id = g.country_id), 0) AS DECIMAL(15,2)) AS revenue
FROM pc g GROUP BY country_id
