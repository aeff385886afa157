"""An incrementally built inverted index of the terms in message bodies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    regexp_extract_all,
)

from auditloom.functions.text import ascii_lower
from auditloom.sinks.pruning import build_id_pruning_filter
from auditloom.sinks.versioned import VersionedTable
from auditloom.workspace import materialize

# Terms consist of letters, digits, hyphens, underscores, non-ASCII characters and interior dots.
_WORD_CHARS = r"\w\-\P{ASCII}"
_WORD_PATTERN = f"[{_WORD_CHARS}](?:[.{_WORD_CHARS}]*[{_WORD_CHARS}])?"

_INDEX_TABLES = ("postings", "events")


def extract_index_terms(text: Column) -> Column:
    """Tokenize text into distinct ASCII-lowercased terms. IPv4 addresses and domains stay intact."""
    return array_distinct(regexp_extract_all(ascii_lower(text), lit(_WORD_PATTERN), 0))


class InvertedIndex:
    """Maps each term to the events that contain it. Supports only one writer at a time.

    Each increment has a ``postings`` partition, sorted by term for data skipping, and an ``events``
    partition that lists the indexed events. Both are committed in one atomic step.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = VersionedTable(spark, path, ["increment", "part"])

    def add(self, logs: DataFrame) -> None:
        """Index decoded events, skipping those that are already indexed."""
        self._table.create(
            "word string, event_id bigint, received_at timestamp, increment int, part string"
        )
        events = logs.select("event_id", "received_at", "body")
        if increments := self._folders("events"):
            indexed_events = self._table.read(increments).filter(
                build_id_pruning_filter(events)
            )
            events = events.join(
                indexed_events.select("event_id"), "event_id", "left_anti"
            )
        events = materialize(events.distinct())
        if events.count() == 0:
            return
        terms = coalesce(extract_index_terms(col("body")), array())
        term = explode(array_append(terms, lit(None).cast("string"))).alias("word")
        entries = events.select(term, "event_id", "received_at").withColumns(
            {
                "increment": lit(len(increments)),
                "part": expr("if(word IS NULL, 'events', 'postings')"),
            }
        )
        new_partitions = [
            f"increment={len(increments)}/part={part}" for part in _INDEX_TABLES
        ]
        self._table.replace(entries, new_partitions, order_by=["word", "event_id"])

    def find(self, query: str) -> DataFrame:
        """Return ``event_id`` and ``received_at`` for the events that contain every query term."""
        query_terms = (
            self._spark.range(1).select(extract_index_terms(lit(query))).first()[0]
        )
        hits = (
            self._postings()
            .filter(col("word").isin(query_terms))
            .groupBy("event_id", "received_at")
        )
        return hits.count().filter(col("count") == len(query_terms)).drop("count")

    def vocabulary(self) -> DataFrame:
        """Return each term's event count, first and last arrival times, and latest event's id."""
        return (
            self._postings()
            .groupBy("word")
            .agg(
                count("*").alias("n_events"),
                F.min("received_at").alias("first_seen"),
                expr(
                    "max(struct(received_at AS last_seen, event_id AS last_event_id)) AS last"
                ),
            )
            .select("word", "n_events", "first_seen", "last.*")
        )

    def _postings(self) -> DataFrame:
        return self._table.read(self._folders("postings"))

    def _folders(self, part: str) -> set[str]:
        return {
            path for path in self._table.folders() if path.endswith(f"/part={part}")
        }
