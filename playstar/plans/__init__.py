"""Music-specific jobs built from the generic operators.

Every public job takes ``(spark, source_dir, ...)`` where ``source_dir`` is a
folder holding the input tables (``log_events``, ``song_records``,
``json_lines``, ``listener_state``) and returns a DataFrame.
"""
