SELECT store_id, film_id, count(DISTINCT inventory_id) AS copies FROM inventory GROUP BY ALL
