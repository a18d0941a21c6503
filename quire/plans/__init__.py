"""Composed batch jobs: the daily run, staging, exports, reports and reruns."""
