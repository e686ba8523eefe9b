"""Whole jobs: the cleaning job, the end-to-end demand run, and one job per
analysis that reads a folder of raw tables (``rentalytics.plans.jobs``)."""
