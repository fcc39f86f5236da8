"""Jobs that read the housing tables and compose operators into answers."""
