"""weftgraph: graph, text and table analytics as PySpark DataFrame jobs.

Subpackages:

* ``sources``   -- readers and writers: edge and arc text, binary graphs,
  transaction files, text sinks and Parquet round trips;
* ``functions`` -- column expressions: hashes, tokenizers, stored-order numbering;
* ``operators`` -- DataFrame-in, DataFrame-out operators: profiling, PageRank,
  searches, cores, partitioning, pattern mining, tensors, word counts;
* ``plans``     -- complete jobs over a folder of tables, one per question;
* ``streaming`` -- Structured Streaming word jobs over landed text files.
"""

__version__ = "0.1.0"
