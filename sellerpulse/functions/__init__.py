"""Calendar, window bounds and casts used by the jobs."""
