"""Sources and sinks: the raw zone, CSV exports, the lake zones and the catalog."""
