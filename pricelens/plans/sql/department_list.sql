SELECT department_name, count(*) AS categories FROM hierarchy GROUP BY department_name
