"""Reports on traces, production, schedules, orders and bills of materials."""
