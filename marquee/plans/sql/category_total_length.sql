WITH links AS (SELECT DISTINCT film_id, category_id FROM film_category)
SELECT c.name AS category, CAST(sum(f.length) AS BIGINT) AS total_length
FROM links l JOIN film f USING (film_id) JOIN category c USING (category_id)
WHERE f.length IS NOT NULL GROUP BY c.name ORDER BY total_length DESC, category LIMIT 5
