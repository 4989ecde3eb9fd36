-- Families of crosswalk names, following links transitively (reachability closure).
WITH RECURSIVE tm AS (SELECT upper(NULLIF(var_c1, '')) AS a, upper(NULLIF(var_c2, '')) AS b FROM trend_map),
nodes AS (SELECT a AS n FROM tm WHERE a IS NOT NULL UNION SELECT b FROM tm WHERE b IS NOT NULL),
e AS (SELECT a AS s, b AS d FROM tm WHERE a IS NOT NULL AND b IS NOT NULL
      UNION SELECT b, a FROM tm WHERE a IS NOT NULL AND b IS NOT NULL),
reach(s, d) AS (SELECT n, n FROM nodes UNION SELECT r.s, e.d FROM reach r JOIN e ON r.d = e.s)
SELECT s AS variable, min(d) AS group_id, count(DISTINCT d) AS group_size FROM reach GROUP BY s
