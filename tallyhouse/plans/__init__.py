"""End-to-end batch jobs: each reads its inputs, updates persisted tables and reports the results."""
