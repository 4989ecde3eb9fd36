-- One row per catalog row and vocabulary name occurring in its routing text.
WITH v AS (SELECT variable AS name, min(row_ord) AS first_ord FROM var_catalog GROUP BY variable),
p AS (SELECT name, row_number() OVER (ORDER BY first_ord, name) AS mention_pos FROM v)
SELECT c.row_ord, c.variable, p.name AS mentioned, p.mention_pos
FROM var_catalog c JOIN p ON contains(c.constructed_vars, p.name)
