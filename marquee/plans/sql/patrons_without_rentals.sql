SELECT customer_id, store_id, first_name, last_name, active, create_date FROM patron
WHERE customer_id NOT IN (SELECT customer_id FROM rental WHERE customer_id IS NOT NULL)
