WITH k AS (SELECT actor_id, upper(regexp_replace(first_name, '^\s+|\s+$', '', 'g')) || ' ' || upper(regexp_replace(last_name, '^\s+|\s+$', '', 'g')) AS name FROM actor)
SELECT name, count(DISTINCT actor_id) AS actors, list_sort(list(DISTINCT actor_id)) AS actor_ids FROM k GROUP BY name HAVING count(DISTINCT actor_id) >= 2
