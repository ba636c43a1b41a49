SELECT name, CAST(strlen(name) AS BIGINT) AS category_length FROM category
ORDER BY category_length DESC, name LIMIT 5
