SELECT from_type, to_type, coalesce(cause, 'triggers') AS cause, coalesce(taken, 0) AS link_count,
       coalesce(taken, 0) / sum(taken) OVER (PARTITION BY from_type) AS share
FROM (SELECT from_type, to_type, cause, count(*) AS taken FROM links GROUP BY ALL)
FULL JOIN rules USING (from_type, to_type)
