"""DataFrame-to-DataFrame jobs: staging, merge, state, fact, KPIs, reports and quality checks."""
