"""Column expressions shared by the jobs: typing of source text, exact ratios, fingerprints."""
