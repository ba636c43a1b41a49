SELECT s.store_id, m.first_name AS manager_first_name, m.last_name AS manager_last_name, c.city,
  (SELECT count(*) FROM staff x WHERE x.store_id = s.store_id) AS staff_count
FROM store s LEFT JOIN staff m ON m.staff_id = s.manager_staff_id LEFT JOIN city c ON c.city_id = s.city_id
