SELECT *, finding_count = 0 AS passed
FROM (SELECT 'check_bom_links' AS check_name, count(*) AS finding_count FROM {check_bom_links}
      UNION ALL SELECT 'check_event_links', count(*) FROM {check_event_links}
      UNION ALL SELECT 'check_event_types', count(*) FROM {check_event_types}
      UNION ALL SELECT 'check_guards', count(*) FROM {check_guards}
      UNION ALL SELECT 'check_missing_successors', count(*) FROM {check_missing_successors}
      UNION ALL SELECT 'check_time_regressions', count(*) FROM {check_time_regressions}
      UNION ALL SELECT 'check_attrs', count(*) FROM {check_attrs})
