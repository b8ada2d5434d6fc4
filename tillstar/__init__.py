"""tillstar: retail point-of-sale analytics on Apache Spark.

Raw vendor feeds (item catalog, loyalty records, till transactions) are
cleaned into a silver layer, modelled into a star schema of four
dimensions and two facts, checked by a data-quality suite, and reported
on through a metrics layer.  Every step is a DataFrame transformation, so
Spark plans, distributes and optimises the work.
"""

__version__ = "0.1.0"
