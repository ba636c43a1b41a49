WITH loans AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
, a AS (SELECT inventory_id, count(*) AS loans,
  sum(CASE WHEN return_date IS NOT NULL AND return_date >= rental_date THEN datediff('microsecond', rental_date, return_date) / 86400000000.0 END) AS days,
  count(*) FILTER (WHERE return_date IS NULL) AS open_loans, max(rental_date) AS last_rental_date FROM loans GROUP BY inventory_id)
SELECT i.inventory_id, i.store_id, i.film_id, coalesce(a.loans, 0) AS loans, coalesce(a.days, 0.0) AS days_out,
  coalesce(a.open_loans, 0) AS open_loans, a.last_rental_date FROM inventory i LEFT JOIN a USING (inventory_id)
