-- One roster row per id: the smallest non-null name and the power of a row holding it.
SELECT id,
       arg_min(power, (name IS NULL, name, power)) AS power,
       min(name) AS name
FROM characters GROUP BY id
