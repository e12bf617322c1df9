"""flowtally: network-flow analytics on Spark DataFrames.

The package decodes flow records exported by routers, labels both endpoints
of every flow with a product path from an address lookup table, routes the
records into one document index per day and totals traffic per address,
exporter, interface and product path.  Beside the flow work it counts words
in collector logs, queries a JSON people file with SQL, indexes trip
records and writes and reads encoded text files.

Layout:

- ``sources``   readers for tables, text, JSON, indexes, files and lookups
- ``sinks``     writers for pair text, routed indexes and encoded text
- ``functions`` column-level building blocks (flow JSON codec, routing, tokens)
- ``operators`` DataFrame -> DataFrame transformations
- ``plans``     whole jobs over a folder of tables, one function per job
- ``streaming`` Structured Streaming jobs that share the batch logic
"""

__version__ = "0.1.0"
