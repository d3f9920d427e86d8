"""Spark analytics for product teams' activity logs.

The library types the raw sheet exports that product owners keep (improvement
proposals, ceremonies and meetings, delivered documents and backlog reviews),
filters them by period and category, and computes adoption, attendance,
quality and productivity indicators, peak days, threshold alerts and text
reports for every team in one Spark job.

Layout:

- ``functions``: column expressions (day-first dates, SIM/NÃO flags, ratios).
- ``sources``: raw schemas, typing, encoding, validation, landing and export.
- ``operators``: filters, aggregates, peak days, alerts and question routing.
- ``plans``: dashboards, reports and the organisation scorecard.
- ``streaming``: incremental versions of the landing and headline jobs.
- ``jobs``: ready-made jobs that read the raw tables from a folder.
- ``session``: the Spark settings the plans are designed for.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs", "session"]
