"""tidepool: PySpark jobs for incident records, link graphs, temporal graphs and message feeds."""
