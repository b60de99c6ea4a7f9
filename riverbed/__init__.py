"""riverbed: event analytics on Spark.

Composable ``DataFrame -> DataFrame`` operators for keyed running aggregates,
count, time and session windows, lookup and change-data-capture joins,
stateful alerts and event-sequence detection, document search and facets,
plus readers and writers for restartable ingestion and delivery.

Every operator is written with the DataFrame API so that Catalyst plans it and
the work is partitioned and shuffled by Spark.  Operators that must follow an
order within a key split hot keys into chunks (see ``operators.running``) so
that no single key is processed by a single task.
"""

__all__ = ["session", "tables"]
