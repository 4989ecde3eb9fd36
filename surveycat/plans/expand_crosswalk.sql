-- One row per named side of each crosswalk line, empty strings read as null.
WITH tm AS (
  SELECT ord, NULLIF(var_c1, '') AS var_c1, NULLIF(var_c2, '') AS var_c2,
         NULLIF(generic_label_en, '') AS generic_label_en, NULLIF(generic_label_de, '') AS generic_label_de,
         NULLIF(soft_trend_explanation, '') AS soft_trend_explanation, NULLIF(trend, '') AS trend
  FROM trend_map)
SELECT ord, 'Cycle 1' AS cycle, var_c1 AS variable, var_c2 AS trend_var,
       generic_label_en, generic_label_de, soft_trend_explanation, trend
FROM tm WHERE var_c1 IS NOT NULL
UNION ALL
SELECT ord, 'Cycle 2', var_c2, var_c1, generic_label_en, generic_label_de, soft_trend_explanation, trend
FROM tm WHERE var_c2 IS NOT NULL
