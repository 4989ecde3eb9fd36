-- Catalog joined with the expanded crosswalk on the upper-cased name.
WITH tm AS (
  SELECT ord, NULLIF(var_c1, '') AS var_c1, NULLIF(var_c2, '') AS var_c2,
         NULLIF(generic_label_en, '') AS generic_label_en, NULLIF(generic_label_de, '') AS generic_label_de,
         NULLIF(soft_trend_explanation, '') AS soft_trend_explanation, NULLIF(trend, '') AS trend
  FROM trend_map),
x AS (
  SELECT ord, 'Cycle 1' AS cycle, var_c1 AS variable, var_c2 AS trend_var, generic_label_en, generic_label_de,
         soft_trend_explanation, trend FROM tm WHERE var_c1 IS NOT NULL
  UNION ALL
  SELECT ord, 'Cycle 2', var_c2, var_c1, generic_label_en, generic_label_de, soft_trend_explanation, trend
  FROM tm WHERE var_c2 IS NOT NULL)
SELECT c.row_ord, x.ord AS xw_ord, x.cycle AS xw_cycle, c.variable,
       coalesce(c.cycle, x.cycle) AS cycle,
       coalesce(c.generic_label_en, x.generic_label_en) AS generic_label_en,
       coalesce(c.generic_label_de, x.generic_label_de) AS generic_label_de,
       x.trend, x.trend_var, x.soft_trend_explanation
FROM var_catalog c FULL OUTER JOIN x ON upper(c.variable) = upper(x.variable)
