WITH sized AS (SELECT *, count(*) OVER (PARTITION BY parent) AS size FROM usages QUALIFY size >= 3)
SELECT a.parent AS part_a, b.parent AS part_b, count(*) AS shared_components,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.child = b.child AND a.parent < b.parent
GROUP BY a.parent, b.parent, a.size, b.size HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
