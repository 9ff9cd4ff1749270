"""End-to-end jobs: building the ABT, scoring and diagnosing churn."""
