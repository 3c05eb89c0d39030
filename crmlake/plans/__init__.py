"""Table builds: staging, marts, reports, incremental merges and the full refresh."""
