"""Scheduled jobs. Each follows the write-audit-publish pattern and is safe to rerun."""
