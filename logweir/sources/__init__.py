"""Log sources and sinks: input datasets, topics, journals and tables."""
