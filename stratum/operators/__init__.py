"""DataFrame-to-DataFrame operators: change capture, summaries, profiles, joins."""
