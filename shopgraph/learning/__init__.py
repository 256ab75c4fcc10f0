"""Models trained on historical factory data. Each trains on data before a cutoff and is evaluated on the rest."""
