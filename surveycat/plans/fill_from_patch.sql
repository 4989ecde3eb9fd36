-- Null cells filled from the patch by exact name; unmatched patch rows appended.
SELECT c.row_ord, coalesce(c.variable, p.variable) AS variable,
       coalesce(c.generic_label_de, p.generic_label_de_a) AS generic_label_de,
       coalesce(c.generic_label_en, p.generic_label_en_a) AS generic_label_en,
       coalesce(c.cycle, p.cycle_a) AS cycle,
       coalesce(c.soft_trend_explanation, p.soft_trend_explanation_a) AS soft_trend_explanation,
       coalesce(c.trend_var, p.trend_var_a) AS trend_var,
       coalesce(c.trend, p.trend_a) AS trend
FROM var_catalog c FULL OUTER JOIN catalog_patch p ON c.variable = p.variable
