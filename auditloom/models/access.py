"""Score logins by how unlikely it is that the account accesses the host.

An account's home hosts are the top hosts that it uses often and few other accounts use. Its peers
are the accounts that share a home host. The probability of a host is estimated from the account's
login history, smoothed towards peer usage and then towards global host popularity. Peer usage is
aggregated per home host, which avoids a pairwise join of accounts.
"""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    log,
    log1p,
    lower,
    row_number,
    when,
)

from auditloom.operators.audit import is_start
from auditloom.primitives.joins import lookup_join
from auditloom.sinks.versioned import publish
from auditloom.workspace import materialize

_USER_HOST_KEY = ["local_user", "host"]

# Weight of the peer prior, as a pseudo-count of the account's own logins.
_PEER_WEIGHT = 3.0

# Share of the prior given to global popularity, so hosts that no peer uses keep some probability.
_POPULARITY_WEIGHT = 0.2


@dataclass(frozen=True)
class AccessModel:
    """The fitted model tables. Account and host names are lower-cased in all of them."""

    usage: DataFrame
    homes: DataFrame
    peer_usage: DataFrame

    @classmethod
    def learn(cls, history: DataFrame, n_home_hosts: int = 5) -> "AccessModel":
        """Learn from the session starts of a login table."""
        login_count = count_distinct("event_id").alias("n_own")
        usage = materialize(
            _get_session_starts(history).groupBy(*_USER_HOST_KEY).agg(login_count)
        )
        shared_hosts = (
            usage.groupBy("host")
            .agg(count("*").alias("n_accounts"))
            .filter("n_accounts > 1")
        )
        affinity_window = Window.partitionBy("local_user").orderBy(
            (log1p("n_own") / log1p("n_accounts")).desc(), "host"
        )
        home_hosts = materialize(
            lookup_join(usage, shared_hosts, ["host"], "inner")
            .withColumn("place", row_number().over(affinity_window))
            .filter(col("place") <= n_home_hosts)
            .select("local_user", col("host").alias("home"))
        )
        peer_groups = lookup_join(usage, home_hosts, ["local_user"], "inner").groupBy(
            "home", "host"
        )
        return cls(usage, home_hosts, peer_groups.agg(count("*").alias("n_peers")))

    def save(self, output_dir: str) -> "AccessModel":
        """Publish the tables under ``output_dir`` and return a model backed by the saved tables."""
        table_names = (field.name for field in fields(self))
        return AccessModel(
            *(
                publish(getattr(self, name), f"{output_dir}/{name}")
                for name in table_names
            )
        )

    def score(self, logins: DataFrame) -> DataFrame:
        """Each session start's ``score``, the negative log chance of its host, and the evidence.

        ``n_own`` counts the account's earlier logins there, ``peer_share`` is the host's part in
        what the peers use, and ``familiarity`` sums both up in words.
        """
        session_starts = materialize(_get_session_starts(logins).distinct())
        user_hosts = session_starts.select(*_USER_HOST_KEY).distinct()
        account_totals = self.usage.groupBy("local_user").agg(
            F.sum("n_own").alias("n_logins")
        )
        host_totals = materialize(
            self.usage.groupBy("host").agg(count("*").alias("n_accounts"))
        )
        features = self._with_peer_share(user_hosts).join(
            self.usage, _USER_HOST_KEY, "left"
        )
        features = lookup_join(
            lookup_join(features, account_totals, ["local_user"]), host_totals, ["host"]
        ).fillna(0)

        total_usage = host_totals.agg(F.sum(col("n_accounts") + 1)).collect()[0][0] or 0
        popularity = (col("n_accounts") + 1) / (total_usage + 1)
        prior = (1 - _POPULARITY_WEIGHT) * col(
            "peer_share"
        ) + _POPULARITY_WEIGHT * popularity
        probability = (col("n_own") + _PEER_WEIGHT * prior) / (
            col("n_logins") + _PEER_WEIGHT
        )
        # An unseen account is itself anomalous, so scale by the historical rate of first logins.
        new_account_rate = account_totals.selectExpr(
            "(count(*) + 1) / (coalesce(sum(n_logins), 0) + 1)"
        ).scalar()
        probability *= when(col("n_logins") == 0, new_account_rate).otherwise(1.0)
        familiarity = (
            when(col("n_own") > 0, "used before")
            .when(col("peer_share") > 0, "used by peers")
            .when(col("n_logins") > 0, "unfamiliar")
            .otherwise("new account")
        )
        scores = features.select(
            *_USER_HOST_KEY,
            "n_own",
            "peer_share",
            familiarity.alias("familiarity"),
            (-log(probability)).alias("score"),
        )
        return lookup_join(session_starts, scores, _USER_HOST_KEY).select(
            *session_starts.columns, *scores.columns[len(_USER_HOST_KEY) :]
        )

    def _with_peer_share(self, user_hosts: DataFrame) -> DataFrame:
        home_totals = self.peer_usage.groupBy("home").agg(
            F.sum("n_peers").alias("n_uses")
        )
        with_homes = lookup_join(
            lookup_join(user_hosts, self.homes, ["local_user"]), home_totals, ["home"]
        )
        peer_share = expr("avg(coalesce(n_peers / n_uses, 0)) AS peer_share")
        return (
            lookup_join(with_homes, self.peer_usage, ["home", "host"])
            .groupBy(*_USER_HOST_KEY)
            .agg(peer_share)
        )


def _get_session_starts(logins: DataFrame) -> DataFrame:
    session_starts = logins.filter(is_start()).dropna(subset=_USER_HOST_KEY)
    lowercase_keys = (lower(name).alias(name) for name in _USER_HOST_KEY)
    return session_starts.select("event_id", *lowercase_keys, "send_timestamp")
