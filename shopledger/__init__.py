"""Spark jobs for retail shop books: imports, current tables, classification, matching, ledger and reports.

Subpackages: ``functions`` (column expressions), ``sources`` (tables and
landed-file importers), ``operators`` (DataFrame-to-DataFrame operators),
``plans`` (jobs over a folder of tables), ``streaming`` (Structured Streaming
jobs). Run ``python -m shopledger --help`` for the command line.
"""
