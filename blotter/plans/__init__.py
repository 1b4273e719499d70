"""Multi-step jobs: building and refreshing stored tables, and reports."""
