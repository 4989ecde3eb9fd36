-- Catalog cells overwritten by the last override rule naming them.
WITH r AS (
  SELECT variable, target_col, value,
         row_number() OVER (PARTITION BY variable, target_col ORDER BY stage DESC, rule_id DESC) AS rn
  FROM fix_rules WHERE kind = 'override'),
p AS (
  SELECT variable,
    bool_or(target_col = 'question_text_en') AS h1, max(value) FILTER (WHERE target_col = 'question_text_en') AS v1,
    bool_or(target_col = 'question_text_de') AS h2, max(value) FILTER (WHERE target_col = 'question_text_de') AS v2,
    bool_or(target_col = 'responses_en') AS h3, max(value) FILTER (WHERE target_col = 'responses_en') AS v3,
    bool_or(target_col = 'responses_de') AS h4, max(value) FILTER (WHERE target_col = 'responses_de') AS v4,
    bool_or(target_col = 'constructed_vars') AS h5, max(value) FILTER (WHERE target_col = 'constructed_vars') AS v5,
    bool_or(target_col = 'ref_variables') AS h6, max(value) FILTER (WHERE target_col = 'ref_variables') AS v6,
    bool_or(target_col = 'generic_label_de') AS h7, max(value) FILTER (WHERE target_col = 'generic_label_de') AS v7,
    bool_or(target_col = 'generic_label_en') AS h8, max(value) FILTER (WHERE target_col = 'generic_label_en') AS v8,
    bool_or(target_col = 'cycle') AS h9, max(value) FILTER (WHERE target_col = 'cycle') AS v9,
    bool_or(target_col = 'soft_trend_explanation') AS h10, max(value) FILTER (WHERE target_col = 'soft_trend_explanation') AS v10,
    bool_or(target_col = 'trend') AS h11, max(value) FILTER (WHERE target_col = 'trend') AS v11,
    bool_or(target_col = 'trend_var') AS h12, max(value) FILTER (WHERE target_col = 'trend_var') AS v12
  FROM r WHERE rn = 1 GROUP BY variable)
SELECT c.row_ord, c.variable,
  CASE WHEN p.h1 THEN p.v1 ELSE c.question_text_en END AS question_text_en,
  CASE WHEN p.h2 THEN p.v2 ELSE c.question_text_de END AS question_text_de,
  CASE WHEN p.h3 THEN p.v3 ELSE c.responses_en END AS responses_en,
  CASE WHEN p.h4 THEN p.v4 ELSE c.responses_de END AS responses_de,
  CASE WHEN p.h5 THEN p.v5 ELSE c.constructed_vars END AS constructed_vars,
  CASE WHEN p.h6 THEN p.v6 ELSE c.ref_variables END AS ref_variables,
  CASE WHEN p.h7 THEN p.v7 ELSE c.generic_label_de END AS generic_label_de,
  CASE WHEN p.h8 THEN p.v8 ELSE c.generic_label_en END AS generic_label_en,
  CASE WHEN p.h9 THEN p.v9 ELSE c.cycle END AS cycle,
  CASE WHEN p.h10 THEN p.v10 ELSE c.soft_trend_explanation END AS soft_trend_explanation,
  CASE WHEN p.h11 THEN p.v11 ELSE c.trend END AS trend,
  CASE WHEN p.h12 THEN p.v12 ELSE c.trend_var END AS trend_var
FROM var_catalog c LEFT JOIN p USING (variable)
