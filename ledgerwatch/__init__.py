"""ledgerwatch: card-payment fraud scoring and monitoring as Spark jobs.

The package turns labelled card tables into keyed JSON transaction events,
trains and evaluates a class-weighted boosted-tree model with MLlib, scores
events in batch or with Structured Streaming, writes decisions and alerts,
and computes the monitoring KPIs, risk distributions and time series, all as
distributed DataFrame work.

Layout:

- ``functions``: Column expressions (decision rules, JSON codec, time parsing,
  display formats, producer identifiers).
- ``sources``: table, CSV and topic readers, and the result-table sinks.
- ``operators``: DataFrame-to-DataFrame building blocks (monitoring panels,
  summaries, audits, evaluation, message checks, labelled-data jobs).
- ``plans``: multi-step jobs (training, batch scoring, one monitoring refresh).
- ``streaming``: streaming scoring and live aggregates.
"""

__version__ = "0.1.0"
