SELECT s.store_id, c.city, c.country FROM store s JOIN city c USING (city_id)
