"""Sources and sinks: dictionary tables, list trees, XML releases, list writers."""
