"""Query plans over stored tables, and the jobs that write tables and state."""
