"""msgsql: typed SQL jobs over streams and tables of JSON messages, on Spark.

A job declares a source schema, one SQL statement over the view ``source``,
optional user functions and a sink schema.  Messages are decoded into typed
columns, the statement runs once per micro-batch (or once over a table), and
each result row is written back as a JSON message.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run on executors (pandas UDFs, mapInPandas
# helpers) travel with the task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
