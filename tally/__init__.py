"""tally: reconcile a seller's ERP invoice lines with marketplace settlement reports on Spark.

The library is a set of DataFrame-to-DataFrame functions:

* ``tally.functions``  column builders that parse Brazilian money, dates and identifiers;
* ``tally.sources``    readers for the line tables and for batch folders of CSV exports;
* ``tally.operators``  the ERP order table, the settlement reshapes, the reconciliation
                        joins, reject reports and audit summaries;
* ``tally.plans``      marketplace profiles and whole jobs over a data folder;
* ``tally.sinks``      bucketed result writers and the spreadsheet export;
* ``tally.streaming``  incremental versions of the ERP rollup and the B2W reconciliation.
"""

__version__ = "0.1.0"
