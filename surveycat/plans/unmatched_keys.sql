-- Crosswalk sides whose upper-cased name matches no upper-cased catalog name.
WITH tm AS (
  SELECT ord, NULLIF(var_c1, '') AS var_c1, NULLIF(var_c2, '') AS var_c2, NULLIF(trend, '') AS trend FROM trend_map),
x AS (
  SELECT ord, 'Cycle 1' AS cycle, var_c1 AS variable, var_c2 AS trend_var, trend FROM tm WHERE var_c1 IS NOT NULL
  UNION ALL
  SELECT ord, 'Cycle 2', var_c2, var_c1, trend FROM tm WHERE var_c2 IS NOT NULL)
SELECT ord, cycle, variable, upper(variable) AS variable2, trend_var, trend
FROM x WHERE upper(variable) NOT IN (SELECT upper(variable) FROM var_catalog)
