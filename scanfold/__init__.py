"""scanfold: scan-findings analytics on Spark.

Reads landed web (JSON) and host (XML) scanner reports, flattens them into one
findings table, removes duplicates in input order, labels every finding with
the first matching ATT&CK rule, scores and ranks it, and builds verification
queues, reports and summaries. Every step is a DataFrame -> DataFrame function
so that Catalyst plans the whole job; nothing is collected to the driver except
the small, size-checked rule list.
"""

__all__ = ["schemas", "functions", "sources", "operators", "plans", "streaming"]
