WITH l AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
p AS (SELECT rental_id, sum(amount) AS paid FROM (SELECT DISTINCT payment_id, rental_id, amount, payment_date FROM payment)
  WHERE payment_date <= TIMESTAMP '2025-01-15' GROUP BY 1),
c AS (SELECT customer_id, rental_id, rental_rate + least(replacement_cost, greatest(0, floor(epoch_us(
    least(coalesce(return_date, TIMESTAMP '2025-01-15'), TIMESTAMP '2025-01-15')) / 86400e6
    - epoch_us(rental_date + to_days(rental_duration)) / 86400e6))::INTEGER) AS cost
  FROM l JOIN inventory USING (inventory_id) JOIN film USING (film_id)
  WHERE customer_id IS NOT NULL AND rental_date <= TIMESTAMP '2025-01-15')
SELECT customer_id, count(*) AS loans, sum(cost)::DECIMAL(15,2) AS charged, coalesce(sum(paid), 0)::DECIMAL(15,2) AS paid,
  (sum(cost) - coalesce(sum(paid), 0))::DECIMAL(16,2) AS balance
FROM c LEFT JOIN p USING (rental_id) GROUP BY 1
