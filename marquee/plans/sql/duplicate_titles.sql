SELECT upper(regexp_replace(title, '^\s+|\s+$', '', 'g')) AS title, count(DISTINCT film_id) AS number_films_same_title
FROM film GROUP BY 1 HAVING count(DISTINCT film_id) > 1
