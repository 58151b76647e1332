"""Sources and sinks: the warehouse tables, landing folders, CSV exports and stored tables."""
