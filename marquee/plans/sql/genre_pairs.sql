WITH links AS (SELECT DISTINCT film_id, category_id FROM film_category)
SELECT a.category_id AS category_id_1, x.name AS name_1, b.category_id AS category_id_2, y.name AS name_2, count(DISTINCT a.film_id) AS films
FROM links a JOIN links b ON a.film_id = b.film_id AND a.category_id < b.category_id
LEFT JOIN category x ON x.category_id = a.category_id LEFT JOIN category y ON y.category_id = b.category_id GROUP BY ALL
