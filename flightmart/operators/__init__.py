"""DataFrame-to-DataFrame operators.

- ``transforms``: dimension and fact rows from source rows.
- ``keys``: dense surrogate keys and declared-schema conformance.
- ``enrich``: airport and airline joins, the per-flight delay features.
- ``reports``: delay summaries, rankings and distributions.
- ``model``: the delay classifier, its split and metrics.
- ``quality``: referential-integrity checks of the source relations.
- ``sizing``: the size check behind every broadcast.
"""
