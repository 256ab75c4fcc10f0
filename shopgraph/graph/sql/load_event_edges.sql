SELECT event_id, rel_type, target_id FROM belongs
