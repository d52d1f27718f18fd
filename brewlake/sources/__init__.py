"""Sources and sinks: input tables, dated layer folders and the paged API."""
