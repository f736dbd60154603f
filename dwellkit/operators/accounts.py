"""Account registration with first-come uniqueness on two keys.

A request is accepted when neither its ``user_id`` nor its ``api_token``
is held by an existing account or by an earlier accepted request; a
rejected request blocks nothing.  So a decision can depend on a long chain
of earlier ones, but only among requests that keys connect.

Keys that very many requests ask for are settled first, by plain grouping.
What is left falls into groups of connected requests.  Each group is
replayed in order as a stream of rows, and different groups in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellkit.functions.numbers import strip_ws
from dwellkit.operators.components import components
from dwellkit.session import cut_lineage

REQUEST = ["request_id", "requested_at", "user_id", "api_token"]
#: Columns that put requests in order.  Equal times and ids fall back on the keys themselves.
ORDER = ["requested_at", "request_id", "user_id", "api_token"]
#: Turns in which first requests for both of their keys are accepted before groups are replayed.
TURNS = 2


def with_firsts(requests: DataFrame) -> DataFrame:
    """Add ``id_first`` and ``token_first``: the earliest request for each of a request's keys."""
    first = F.min(F.struct(*ORDER, "no"))["no"]
    by_id = requests.groupBy("user_id").agg(first.alias("id_first"))
    by_token = (requests.where("api_token is not null").groupBy("api_token")
                .agg(first.alias("token_first")))
    return (requests.join(by_id, "user_id").join(by_token, "api_token", "left")
            .withColumn("token_first", F.coalesce("token_first", "no")))


def replay(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The accepted requests of groups that arrive one after another, each in order."""
    group, ids, tokens = None, set(), set()
    for frame in frames:
        accepted = []
        for no, root, user_id, token in zip(*(frame[c] for c in ("no", "root", "user_id", "api_token"))):
            if root != group:
                group, ids, tokens = root, set(), set()
            if user_id not in ids and token not in tokens:
                accepted.append(no)
                ids.add(user_id)
                if token is not None:
                    tokens.add(token)
        yield pd.DataFrame({"no": pd.Series(accepted, dtype="int64")})


def first_come(requests: DataFrame) -> DataFrame:
    """The numbers ``no`` of the requests that find both of their keys free."""
    accepted, waiting = requests.select("no").limit(0), requests
    for _ in range(TURNS):
        placed = cut_lineage(with_firsts(waiting))
        winners = placed.where("id_first = no and token_first = no")
        accepted = accepted.union(winners.select("no"))
        waiting = (placed.join(winners.select("user_id"), "user_id", "left_anti")
                   .join(winners.select("api_token"), "api_token", "left_anti")
                   .select(requests.columns))
    placed = cut_lineage(with_firsts(waiting))
    if placed.isEmpty():
        return accepted
    links = placed.select(F.col("no").alias("a"), F.explode(F.array("id_first", "token_first")).alias("b"))
    groups = components(links).withColumnRenamed("node", "no")
    ordered = (placed.join(groups, "no").select("no", "root", *ORDER)
               .repartition("root").sortWithinPartitions("root", *ORDER))
    return accepted.union(ordered.mapInPandas(replay, "no long"))


def settle_registrations(users: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(accepted, rejected)`` requests; rejected rows name the colliding key.

    A null token collides with nothing.  Of a request that was sent several times, one row can be
    accepted and the others collide with it.
    """
    blank = F.coalesce(strip_ws(F.col("user_id")) == "", F.lit(True))
    rows = cut_lineage(requests.groupBy(*REQUEST).agg(F.count("*").alias("times"))
                       .withColumn("no", F.monotonically_increasing_id()))
    free = (rows.where(~blank).join(users.select("user_id"), "user_id", "left_anti")
            .join(users.select("api_token"), "api_token", "left_anti"))
    chosen = cut_lineage(first_come(free.select("no", *REQUEST)).withColumn("accepted", F.lit(True)))
    rows = rows.join(chosen, "no", "left").withColumn("accepted", F.coalesce("accepted", F.lit(False)))
    accepted = rows.where("accepted")
    # A rejected request's id is to blame if its holder came first, and its token otherwise.
    came = F.struct(*ORDER)
    holders = (users.select("user_id", F.lit(True).alias("old"), F.lit(None).cast("long").alias("holder"))
               .union(accepted.select("user_id", F.lit(False), "no"))
               .groupBy("user_id").agg(F.max("old").alias("old"), F.max("holder").alias("holder")))
    times = accepted.select(F.col("no").alias("holder"), came.alias("held_since"))
    lost = rows.withColumn("times", F.col("times") - F.col("accepted").cast("int")).where("times > 0")
    by_id = F.coalesce(F.col("old") | (F.col("held_since") <= came), F.lit(False))
    reason = (F.when(blank, "blank_user_id").when(by_id, "user_id_taken").otherwise("api_token_taken"))
    rejected = (lost.join(holders, "user_id", "left").join(times, "holder", "left")
                .withColumn("reason", reason)
                .withColumn("collided_key", F.when(F.col("reason") == "api_token_taken", F.col("api_token"))
                            .otherwise(F.col("user_id")))
                .withColumn("time", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))))
    return accepted.select(*REQUEST), rejected.select(*REQUEST, "reason", "collided_key")


def register_users(users: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New account table (old rows unchanged plus accepted requests) and the rejected list.

    New ids continue above the largest existing id; they are unique but not
    consecutive.
    """
    accepted, rejected = settle_registrations(users, requests)
    base = users.agg(F.coalesce(F.max("id"), F.lit(0)).alias("base")).first()["base"]
    new_rows = accepted.select(
        (F.lit(base + 1) + F.monotonically_increasing_id()).alias("id"),
        "user_id", "api_token", F.col("requested_at").alias("created_at"))
    table = users.select("id", "user_id", "api_token", "created_at").unionByName(new_rows)
    return table, rejected
