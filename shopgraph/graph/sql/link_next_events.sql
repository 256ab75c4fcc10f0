SELECT src_event_id, dst_event_id, cause FROM links
