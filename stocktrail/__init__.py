"""stocktrail: Spark jobs for the stock-trade disclosures of public officials.

The library covers three stages, each a set of DataFrame functions:

* ingest: stored HTML listing pages -> raw trade rows (13 strings) -> JSON-lines batches;
* clean: raw trade rows -> the typed 15-column trade table, published as Parquet by state;
* report: the cleaned table -> the small aggregates that the dashboard shows.

Every function takes and returns DataFrames; nothing collects data rows to the driver.
"""

__all__ = ["schemas"]
