"""Job plans over the six sales tables.

* ``facts``: order lines aggregated per order and per item, shared by the reports.
* ``reports``: the ten published reports and where each is published.
* ``analytics``: period, as-of and previous-month views, cohorts, top-k, reconciliation, sketches.
* ``quality``: rows that make report totals disagree, postal-code profiles, required columns.
* ``loads``: full snapshot, mark-based incremental loads, load audit, catch-up, daily replay.
* ``upsert``: a keyed table kept as Parquet versions.
* ``publishing``: report publication to a database table and a date-partitioned folder.
* ``imputation`` and ``forecast``: category imputation and next month's units.
* ``jobs``: entry points taking a session and the folder of source tables.
"""
