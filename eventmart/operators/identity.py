"""Identity resolution: maps the log's users, which are app installations, to accounts and identity clusters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.conventions import DAY, TIME, USER
from eventmart.operators.graphs import connected_components
from eventmart.operators.joins import join_salted
from eventmart.operators.timeline import TimeBucketer
from eventmart.sources.scratch import materialize


def daily_active_accounts(events: DataFrame, logins: DataFrame) -> DataFrame:
    """Count daily active users and accounts, assigning each event to the account last signed in on its installation."""
    sign_ins = logins.dropna(subset=[USER]).select(
        USER, F.col("logged_in_at").alias(TIME), "login_id", "account_id"
    )
    bucketer = TimeBucketer(events.select(TIME).union(sign_ins.select(TIME)))
    matched = bucketer.count_as_of(
        events.select(USER, TIME, DAY), sign_ins, [USER], by=[DAY]
    )
    per_account = matched.groupBy(DAY, USER, "latest.account_id").agg(
        F.sum("count").alias("rows")
    )
    return per_account.groupBy(DAY).agg(
        F.sum("rows").alias("events"),
        F.sum(F.when(F.col("account_id").isNull(), F.col("rows")).otherwise(0)).alias(
            "anonymous_events"
        ),
        F.count_distinct(USER).alias("active_users"),
        F.count_distinct("account_id").alias("active_accounts"),
    )


def identity_clusters(logins: DataFrame) -> DataFrame:
    """Cluster users that are transitively linked by shared accounts. The cluster id is the smallest account id."""
    user_accounts = (
        logins.filter(F.col(USER).isNotNull()).select(USER, "account_id").distinct()
    )

    # Represent each user by their smallest account id, giving an integer graph with at most one edge
    # per (user, account) pair.
    user_nodes = materialize(
        user_accounts.groupBy(USER).agg(F.min("account_id").alias("node"))
    )
    edges = (
        join_salted(user_accounts, user_nodes, [USER], ["account_id"])
        .select("account_id", "node")
        .toDF("a", "b")
    )
    components = connected_components(edges)

    user_components = join_salted(user_nodes, components, ["node"], [USER], "left")
    members = materialize(
        user_components.select(
            USER, F.coalesce("component", "node").alias("cluster_id")
        )
    )
    non_root_accounts = components.select(
        F.col("component").alias("cluster_id"), "node"
    )
    cluster_sizes = (
        members.unionByName(non_root_accounts, allowMissingColumns=True)
        .groupBy("cluster_id")
        .agg(
            F.count(USER).alias("cluster_users"),
            (F.count("node") + 1).alias("cluster_accounts"),
        )
    )
    return join_salted(members, cluster_sizes, ["cluster_id"], [USER]).select(
        USER, *cluster_sizes.columns
    )
