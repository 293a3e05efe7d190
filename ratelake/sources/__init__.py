"""Sources and sinks: tables, CSV exports, the lake, the stage and the topic."""
