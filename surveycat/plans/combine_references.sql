-- Free-text references and found names joined by one space.
WITH v AS (SELECT variable AS name, min(row_ord) AS first_ord FROM var_catalog GROUP BY variable),
hits AS (
  SELECT c.row_ord, string_agg(v.name, ', ' ORDER BY v.first_ord, v.name) AS c_vars
  FROM var_catalog c JOIN v ON contains(c.constructed_vars, v.name)
  GROUP BY c.row_ord),
m AS (SELECT c.row_ord, c.ref_variables, coalesce(h.c_vars, '') AS c_vars
      FROM var_catalog c LEFT JOIN hits h USING (row_ord))
SELECT row_ord, coalesce(ref_variables, '') || ' ' || c_vars AS ref_variables, c_vars FROM m
