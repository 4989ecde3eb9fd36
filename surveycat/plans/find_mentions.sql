-- Vocabulary names occurring in each row's routing text, in vocabulary order.
WITH v AS (SELECT variable AS name, min(row_ord) AS first_ord FROM var_catalog GROUP BY variable),
hits AS (
  SELECT c.row_ord, string_agg(v.name, ', ' ORDER BY v.first_ord, v.name) AS c_vars
  FROM var_catalog c JOIN v ON contains(c.constructed_vars, v.name)
  GROUP BY c.row_ord)
SELECT c.row_ord, h.c_vars FROM var_catalog c LEFT JOIN hits h USING (row_ord)
