SELECT thread_id, event_id, occurred_at AS checked_in_at, occurred_at + INTERVAL 8 HOUR AS deadline
FROM thread_order check_in
WHERE event_type = 'OperationCheckIn' AND deadline < (SELECT max(occurred_at) FROM happenings) AND NOT EXISTS (
    FROM thread_order answer
    WHERE answer.thread_id = check_in.thread_id AND answer.event_type = 'OperationCheckOut'
      AND answer.event_no > check_in.event_no AND answer.occurred_at <= check_in.occurred_at + INTERVAL 8 HOUR)
