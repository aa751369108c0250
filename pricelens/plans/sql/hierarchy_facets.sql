, chosen AS (SELECT * FROM hierarchy),
opts AS (
    SELECT 'department_name' AS level, department_name AS value FROM hierarchy
    UNION
    SELECT 'name_2', h.name_2 FROM hierarchy h
    WHERE EXISTS (SELECT 1 FROM chosen c WHERE c.department_name IS NOT DISTINCT FROM h.department_name)
    UNION
    SELECT 'name_3', h.name_3 FROM hierarchy h
    WHERE EXISTS (SELECT 1 FROM chosen c WHERE c.name_2 IS NOT DISTINCT FROM h.name_2)
    UNION
    SELECT 'name_4', h.name_4 FROM hierarchy h
    WHERE EXISTS (SELECT 1 FROM chosen c WHERE c.name_3 IS NOT DISTINCT FROM h.name_3)
),
kept AS (SELECT *, regexp_matches(value, '^[0-9]{2}') AS numeric FROM opts WHERE value IS NOT NULL)
SELECT level, value,
       CAST(row_number() OVER (PARTITION BY level
                               ORDER BY CASE WHEN numeric THEN 0 ELSE 1 END,
                                        CASE WHEN numeric THEN CAST(substr(value, 1, 2) AS INTEGER) END,
                                        value) AS INTEGER) AS sort_rank
FROM kept
