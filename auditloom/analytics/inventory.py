"""Host inventory lookups. The highest ``host_id`` identifies the latest registration."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, max_by, struct

from auditloom.primitives.joins import lookup_join


def get_current_registrations(inventory: DataFrame) -> DataFrame:
    """Return the current ``host_ip`` and ``site`` for each lowercased ``host``."""
    latest = max_by(struct("host_ip", "site"), "host_id").alias("newest")
    return (
        inventory.groupBy(lower("host").alias("host"))
        .agg(latest)
        .select("host", "newest.*")
    )


def with_site(df: DataFrame, inventory: DataFrame) -> DataFrame:
    """Lowercase ``host`` and add its ``site``, or null if the host is not in the inventory."""
    sites = get_current_registrations(inventory).select("host", "site")
    return lookup_join(df.withColumn("host", lower("host")), sites, ["host"])


def with_source_host(logins: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add ``source_host``, the lowercased host most recently registered with the ``remote_ip``."""
    hosts_by_ip = inventory.groupBy(col("host_ip").alias("remote_ip")).agg(
        lower(max_by("host", "host_id")).alias("source_host")
    )
    return lookup_join(logins, hosts_by_ip, ["remote_ip"])
