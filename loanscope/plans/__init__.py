"""Ready-to-run jobs.

Each job takes ``(spark, data_dir)``, reads the portfolio tables it needs
from ``data_dir`` and returns the result as a DataFrame. Jobs that must write
a table (the scores table, the typed ledger, outlier exports, streaming
outputs) write it under the session's shared checkpoint folder and return the
written table.
"""
