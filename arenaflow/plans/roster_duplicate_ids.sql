-- Roster ids held by more than one row, with their sorted names.
SELECT id, count(*) AS n_rows, list_sort(list(name)) AS names FROM characters GROUP BY id HAVING count(*) > 1
