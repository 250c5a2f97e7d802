"""tessera: spatial joins, multi-line JSON counting and seeded k-means as Spark DataFrame jobs.

The package is organised by role:

* ``tessera.sources``   readers (text lines, point and shape tokens, centroid files,
                         multi-line JSON objects) and repeatable generators;
* ``tessera.sinks``     text writers for join pairs, per-value counts and centroid history;
* ``tessera.functions`` column expressions shared by the operators (geometry tests,
                         JSON field text, number parsing and printing, hashing);
* ``tessera.operators`` DataFrame-in, DataFrame-out operators (range join, counts, k-means);
* ``tessera.plans``     end-to-end jobs and table-folder entry points;
* ``tessera.streaming`` Structured Streaming versions of the counting and join jobs.
"""

__version__ = "0.1.0"
