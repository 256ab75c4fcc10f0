FROM happenings WHERE event_type NOT IN (FROM declared)
