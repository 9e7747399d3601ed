"""fieldbook: data quality and analytics for occurrence records on Spark.

Occurrence records say what was observed, where and when.  The library reads
them from Parquet or tab-separated exports, recognises their columns under
several names, normalises partial dates, separates valid from invalid rows by
configurable rules with reason codes, and reports regional totals, top
entities, failure rates, monthly activity spikes, duplicates, taxonomy
roll-ups and more.  Every operator is a lazy DataFrame transformation built
from Spark's own functions, so Catalyst plans and optimises the whole job.
"""

__version__ = "0.1.0"
