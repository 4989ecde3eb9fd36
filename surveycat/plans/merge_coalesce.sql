-- Derived rows merged into the catalog by exact name, catalog values first.
WITH d AS (
  SELECT variable, question_text_de, '[derived var]' AS question_text_en, responses_de, responses_en,
         constructed_vars, ref_variables, generic_label_de, generic_label_en, 'both' AS cycle,
         soft_trend_explanation, trend, trend_var
  FROM extra_vars WHERE list_name = 'derived' AND variable IS NOT NULL)
SELECT c.row_ord, coalesce(c.variable, d.variable) AS variable,
       coalesce(c.question_text_de, d.question_text_de) AS question_text_de,
       coalesce(c.question_text_en, d.question_text_en) AS question_text_en,
       coalesce(c.responses_de, d.responses_de) AS responses_de,
       coalesce(c.responses_en, d.responses_en) AS responses_en,
       coalesce(c.constructed_vars, d.constructed_vars) AS constructed_vars,
       coalesce(c.ref_variables, d.ref_variables) AS ref_variables,
       coalesce(c.generic_label_de, d.generic_label_de) AS generic_label_de,
       coalesce(c.generic_label_en, d.generic_label_en) AS generic_label_en,
       coalesce(c.cycle, d.cycle) AS cycle,
       coalesce(c.soft_trend_explanation, d.soft_trend_explanation) AS soft_trend_explanation,
       coalesce(c.trend, d.trend) AS trend,
       coalesce(c.trend_var, d.trend_var) AS trend_var
FROM var_catalog c FULL OUTER JOIN d ON c.variable = d.variable
