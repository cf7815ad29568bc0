"""Plans: the pipeline wiring, table sinks, full and incremental builds."""
