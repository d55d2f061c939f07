"""Table readers, line and JSON parsers, and the persistent stores."""
