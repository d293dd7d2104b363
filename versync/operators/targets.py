"""Where a sync run's requests go: a live target, or the answers that one has given before."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versync.operators.common import cut_lineage
from versync.operators.delivery import Transport, deliver_and_store, latest_per

# What a request is about: a version of a row, or a key where no version is sent.
REQUEST = ["entity", "_about", "step"]
ANSWER = ["run_id", "job_id", "entity", "row_key", "idd", "step", "http_method", "path", "status_code", "body", "received_at"]


def _with_request(df: DataFrame) -> DataFrame:
    return df.withColumn("_about", F.coalesce(F.col("idd").cast("string"), F.col("row_key")))


class Target(Protocol):
    """Answers a wave of requests.

    ``folder`` is for the answers of this wave alone.  ``stored`` says whether the table of answers already
    holds what this target gives.
    """

    stored: bool

    def answer(self, requests: DataFrame, folder: str) -> DataFrame: ...


class LiveTarget:
    """Sends requests from the executors, each partition through a transport of its own.

    Answers are stored in parts as they come.  After a stop, the same wave sends only what has no answer yet.
    """

    stored = False

    def __init__(self, transport: Callable[[], Transport], partitions: int | None = None,
                 clock: Callable[[], dt.datetime] = lambda: dt.datetime.now(dt.timezone.utc)):
        self.transport, self.partitions, self.clock = transport, partitions, clock

    def answer(self, requests: DataFrame, folder: str) -> DataFrame:
        sent = deliver_and_store(requests, self.transport, self.clock, folder, self.partitions)
        ids = F.xxhash64("request_key").bitwiseAND(F.lit(2**63 - 1))
        return sent.dropDuplicates(["request_key"]).select(ids.alias("response_id"), *ANSWER)


class RecordedTarget:
    """Gives each request the latest answer on record to the same row version and step, in any run.

    Requests that were never answered stay without one.
    """

    stored = True

    def __init__(self, responses: DataFrame):
        self.responses = responses

    def answer(self, requests: DataFrame, folder: str = "") -> DataFrame:
        asked = _with_request(requests).drop("body")
        given = latest_per(_with_request(self.responses), REQUEST, ["received_at", "response_id"],
                           ["status_code", "body", "received_at", "response_id"])
        return cut_lineage(asked.join(given, REQUEST).select("response_id", *ANSWER))


class ResumedTarget:
    """Goes on with a run: what the run has an answer for is not sent again, whatever the answer was."""

    def __init__(self, target: Target, responses: DataFrame):
        self.target, self.given = target, responses
        self.stored = target.stored

    def answer(self, requests: DataFrame, folder: str) -> DataFrame:
        owed = _with_request(requests).join(_with_request(self.given).select(*REQUEST).distinct(), REQUEST, "left_anti")
        known = RecordedTarget(self.given).answer(requests)
        # The folder may also hold answers that are on record by now.
        new = self.target.answer(owed.drop("_about"), folder).join(known, "response_id", "left_anti")
        return known.unionByName(new)


class AcceptingTarget:
    """Stands in for the target in a rehearsal: accepts every request and gives new records ids from a range of their own."""

    stored = False
    FIRST_ID = 1_000_000_000

    def answer(self, requests: DataFrame, folder: str = "") -> DataFrame:
        new = F.lit(self.FIRST_ID) + F.pmod(F.coalesce("idd", F.xxhash64("row_key")), F.lit(self.FIRST_ID))
        known = F.try_variant_get(F.try_parse_json("body"), "$.id", "bigint")
        body = (F.when(F.col("step") == "deal", new.cast("string"))
                .when(F.col("entity") == "receipt", F.to_json(F.struct(F.array(F.struct(new.alias("id"))).alias("addedIncomes"))))
                .otherwise(F.to_json(F.struct(F.when(F.col("step") == "create", new).otherwise(known).alias("id")))))
        return cut_lineage(requests.withColumn("body", body).select(
            F.xxhash64("request_key").bitwiseAND(F.lit(2**63 - 1)).alias("response_id"), "run_id", "job_id", "entity", "row_key", "idd",
            "step", "http_method", "path", F.lit(200).alias("status_code"), "body", F.current_timestamp().alias("received_at")))
