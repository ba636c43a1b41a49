WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
, o AS (SELECT DISTINCT inventory_id FROM loans WHERE rental_date <= TIMESTAMP '2024-06-30 12:00:00'
  AND (return_date IS NULL OR return_date > TIMESTAMP '2024-06-30 12:00:00'))
SELECT i.store_id, count(*) AS copies, count(o.inventory_id) AS copies_out FROM inventory i LEFT JOIN o USING (inventory_id) GROUP BY i.store_id
