WITH t AS (SELECT film_id, title, regexp_split_to_array(lower(title), '[^\p{L}\p{Nd}]+') AS tw,
  regexp_split_to_array(lower(coalesce(description, '')), '[^\p{L}\p{Nd}]+') AS dw FROM film)
SELECT film_id, title, list_contains(tw, 'macho') AS in_title FROM t WHERE list_contains(tw, 'macho') OR list_contains(dw, 'macho')
