"""Sources and sinks: click tables, upload folders, prediction files."""
