"""surveycat: build and search catalogs of survey variables with Spark.

The package turns the raw inputs of a survey-variable catalog (per-country
respondent files, HTML questionnaires, label scripts, a cross-cycle crosswalk
and hand-made correction tables) into one searchable catalog, and answers
searches over it.  Every step is a DataFrame function, so the steps compose
with ``DataFrame.transform`` and Catalyst plans them as one job.

Sub-packages:

* ``sources``    - reading tables, respondent lines, questionnaires; sinks.
* ``functions``  - Column -> Column helpers (CSV fields, text cleanup, regex).
* ``operators``  - the catalog operators (merges, corrections, labels, ...).
* ``plans``      - end-to-end jobs over a folder of input tables.
* ``streaming``  - incremental ingest and continuous search serving.
"""

__all__ = ["columns", "session"]
