-- Upper-case catalog names take the crosswalk spelling of their first crosswalk row.
WITH tm AS (SELECT ord, NULLIF(var_c1, '') AS var_c1, NULLIF(var_c2, '') AS var_c2 FROM trend_map),
x AS (
  SELECT ord, 1 AS side, var_c1 AS variable FROM tm WHERE var_c1 IS NOT NULL
  UNION ALL SELECT ord, 2, var_c2 FROM tm WHERE var_c2 IS NOT NULL),
s AS (SELECT upper(variable) AS k, arg_min(variable, ord * 10 + side) AS spelling FROM x GROUP BY upper(variable))
SELECT c.row_ord,
       CASE WHEN c.variable = upper(c.variable) AND s.spelling IS NOT NULL THEN s.spelling ELSE c.variable END AS variable
FROM var_catalog c LEFT JOIN s ON s.k = c.variable
