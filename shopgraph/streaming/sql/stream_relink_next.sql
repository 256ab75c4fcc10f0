SELECT thread_id, src_event_id, dst_event_id, cause FROM thread_links
