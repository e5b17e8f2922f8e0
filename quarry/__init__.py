"""quarry: batch analytics jobs expressed as Spark DataFrame plans.

The package is organised by layer:

* ``quarry.functions``  column expressions (parsing, calendar keys, text tokens, statistics)
* ``quarry.sources``    table readers and result writers
* ``quarry.operators``  generic DataFrame operators (latest revision, ranking, upserts, sketches)
* ``quarry.plans``      the domain jobs: incidents, forecasting, clustering, trades, ratings,
                        mail, n-grams and songs
* ``quarry.streaming``  incremental versions of some jobs on Structured Streaming
"""

__version__ = "0.1.0"
