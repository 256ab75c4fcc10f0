SELECT rel_type, src_id, dst_id, seq FROM edges
