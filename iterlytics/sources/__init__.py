"""Sources and sinks: line tables, text files and the synthetic generators."""
