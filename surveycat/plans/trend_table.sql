-- Expanded crosswalk minus excluded cycle 2 pairs, many-to-one links collapsed.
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
  FROM tm WHERE var_c2 IS NOT NULL),
ex AS (SELECT variable, value FROM fix_rules WHERE kind = 'exclude' AND target_col = 'trend_var' AND value IS NOT NULL),
kept AS (
  SELECT * FROM x
  WHERE NOT (cycle = 'Cycle 2' AND EXISTS (SELECT 1 FROM ex WHERE ex.variable = x.variable AND ex.value = x.trend_var))),
grp AS (SELECT * FROM kept WHERE cycle = 'Cycle 2' AND trend_var IS NOT NULL),
collapsed AS (
  SELECT ord, 'Cycle 2' AS cycle, variable, trend_var, f.en AS generic_label_en, f.de AS generic_label_de,
         f.ex AS soft_trend_explanation, f.tr AS trend
  FROM (SELECT min(ord) AS ord, variable, string_agg(trend_var, ', ' ORDER BY ord) AS trend_var,
               arg_min({'en': generic_label_en, 'de': generic_label_de, 'ex': soft_trend_explanation, 'tr': trend}, ord) AS f
        FROM grp GROUP BY variable))
SELECT * FROM kept WHERE NOT (cycle = 'Cycle 2' AND trend_var IS NOT NULL)
UNION ALL
SELECT * FROM collapsed
