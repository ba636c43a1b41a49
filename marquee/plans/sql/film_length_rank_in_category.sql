WITH links AS (SELECT DISTINCT film_id, category_id FROM film_category)
SELECT k.category_id, c.name AS category, k.film_id, f.length,
  CAST(rank() OVER (PARTITION BY k.category_id ORDER BY f.length DESC) AS INTEGER) AS length_rank
FROM links k JOIN film f ON f.film_id = k.film_id LEFT JOIN category c ON c.category_id = k.category_id WHERE f.length IS NOT NULL
