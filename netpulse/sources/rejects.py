"""Everything that senders delivered and ingestion refused, with the reason.

Accepted and refused inputs of a source make up all of its inputs, so a count of
these rows tells what a job has left out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.sources.forms import sla_rejects, ticket_rejects
from netpulse.sources.landed import config_rejects
from netpulse.sources.pushes import named_sender, parse_firmware_pushes

REJECT_COLUMNS = ["source", "item", "received_at", "reason", "sender"]


def input_rejects(outcomes: DataFrame, pushes: DataFrame, routers: DataFrame, uploads: DataFrame, posts: DataFrame) -> DataFrame:
    """Refused inputs: source, item, received_at, reason and the sender as the input names it.

    `outcomes` holds push_id and outcome of every metrics push; the other tables are
    as landed.  A push counts once however often it was delivered, uploads and forms
    count each time.
    """
    firmware = parse_firmware_pushes(pushes, routers)
    refused = [
        rows.filter(F.col("outcome") != "accepted").select(F.lit(source).alias("source"), "push_id", F.col("outcome").alias("reason"))
        for source, rows in (("metrics", outcomes), ("firmware", firmware))
    ]
    refused = refused[0].unionByName(refused[1])
    # Few pushes are refused, so only their bodies are looked at again.
    bodies = pushes.select("push_id", "received_at", "body").join(refused.select("push_id").distinct(), "push_id", "left_semi").dropDuplicates(["push_id"])
    pushed = refused.join(bodies, "push_id").select(
        "source", F.col("push_id").cast("string").alias("item"), "received_at", "reason", named_sender(F.col("body")).alias("sender")
    )
    unknown = config_rejects(uploads, routers).filter("reason = 'unknown_token'")
    configs = unknown.select(F.lit("config").alias("source"), F.col("file_name").alias("item"), "received_at", "reason", F.lit(None).cast("string").alias("sender"))
    forms = sla_rejects(posts).select("post_id").union(ticket_rejects(posts).select("post_id"))
    posted = posts.join(forms, "post_id", "left_semi").select(
        F.col("form").alias("source"), F.col("post_id").cast("string").alias("item"), "received_at",
        F.lit("sla_input").alias("reason"), F.col("customer_id").cast("string").alias("sender"),
    )
    return reduce(DataFrame.unionByName, [pushed, configs, posted]).select(*REJECT_COLUMNS)
