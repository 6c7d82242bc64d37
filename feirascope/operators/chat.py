"""Send briefs to a hosted LLM from the executors, logging responses so that runs can resume."""

import hashlib
import http.client
import json
import os
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feirascope.operators.prompts import chat_requests
from feirascope.operators.reshaping import create_empty_df
from feirascope.operators.responses import ATTEMPTS, IS_ACCEPTABLE, parse_responses
from feirascope.sources import filesystem
from feirascope.sources.outputs import Outputs
from feirascope.sources.schemas import MODEL_RESPONSES
from feirascope.sources.scratch import materialize

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPLY_LOG = "model_replies"
RECEIPTS = "model_receipts"

# Takes the request JSON and an idempotency key that is stable for a given attempt. Returns the
# HTTP status and body, both None if no response was received.
Transport = Callable[[str, str], tuple[int | None, str | None]]


class NoCredentialsError(Exception):
    """Raised by a transport when credentials are missing, before any request is sent."""


@dataclass(frozen=True)
class HttpTransport:
    """Transport that POSTs requests to a chat-completions endpoint.

    The bearer token is read on the executor from the environment variable named by `key_variable`,
    so it never appears in a query plan or log.
    """

    url: str
    key_variable: str = "FEIRASCOPE_API_KEY"
    timeout_seconds: float = 45

    def __call__(
        self, request_json: str, idempotency_key: str
    ) -> tuple[int | None, str | None]:
        api_key = os.environ.get(self.key_variable, "").strip()
        if not api_key:
            raise NoCredentialsError(f"{self.key_variable} is not set")
        headers = {
            "Content-Type": "application/json",
            "Idempotency-Key": idempotency_key,
        }
        request = urllib.request.Request(self.url, request_json.encode(), headers)
        request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        try:
            try:
                response = urllib.request.urlopen(request, timeout=self.timeout_seconds)
            except urllib.error.HTTPError as http_error:
                response = http_error
            with response:
                return response.status, response.read().decode(errors="replace")
        except (OSError, http.client.HTTPException):
            return None, None


@dataclass(frozen=True)
class ChatService:
    """A transport with concurrency and retry settings. At most `tasks * requests_per_task` requests are in flight."""

    transport: Transport
    tasks: int = 8
    requests_per_task: int = 4
    retry_pause_seconds: float = 2


def read_reply_log(outputs: Outputs) -> DataFrame:
    """Read all responses logged in `outputs` so far, using the `model_responses` schema."""
    paths = outputs.versions(REPLY_LOG)
    spark = outputs.spark
    return (
        spark.read.schema(MODEL_RESPONSES.ddl).parquet(*paths)
        if paths
        else create_empty_df(spark, MODEL_RESPONSES.ddl)
    )


def query_model_with_retries(
    briefs: DataFrame, service: ChatService, outputs: Outputs
) -> DataFrame:
    """Send each brief until it gets an acceptable response or runs out of attempts, and return the log.

    Tasks checkpoint each response to a receipt file in `outputs` on arrival and check for one before
    sending, so a retried task or resumed run resends only the requests that were in flight, with the
    same idempotency keys. An attempt's responses are logged once all have arrived. Without credentials
    nothing is sent or logged, and the briefs use the rule-based fallback.
    """
    requests = chat_requests(briefs).selectExpr(
        "brief_id", "to_json(request) AS request_json"
    )
    receipts_uri = filesystem.arrow_uri(outputs.spark, f"{outputs.folder}/{RECEIPTS}")
    for attempt in ATTEMPTS:
        completed = (
            parse_responses(read_reply_log(outputs))
            .groupBy("brief_id")
            .agg(expr(f"bool_or(attempt = {attempt} OR {IS_ACCEPTABLE}) AS settled"))
            .where("settled")
        )
        pending = materialize(requests.join(completed, "brief_id", "left_anti"))
        if pending.isEmpty():
            continue
        if attempt != ATTEMPTS[0]:
            time.sleep(service.retry_pause_seconds)
        partitioned = pending.repartition(service.tasks, "brief_id")
        outputs.table(
            REPLY_LOG,
            partitioned.mapInPandas(
                partial(_send_requests, service, attempt, receipts_uri),
                MODEL_RESPONSES.ddl,
            ),
        )
    return read_reply_log(outputs)


def _send_requests(
    service: ChatService, attempt: int, receipts: str, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    fs, root = FileSystem.from_uri(receipts)

    def fetch_response(brief_id: int, request_json: str) -> dict | None:
        idempotency_key = hashlib.sha256(
            f"{brief_id} {attempt} {request_json}".encode()
        ).hexdigest()
        shard_dir = f"{root}/{idempotency_key[:3]}"
        # Treat a partially written receipt file as missing.
        with suppress(FileNotFoundError, json.JSONDecodeError):
            with fs.open_input_stream(f"{shard_dir}/{idempotency_key}") as receipt_file:
                return json.load(receipt_file)
        try:
            status, body = service.transport(request_json, idempotency_key)
        except NoCredentialsError:
            return None
        received_at = f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}"
        response = {
            "brief_id": brief_id,
            "attempt": attempt,
            "received_at": received_at,
            "status": status,
            "body": body,
        }
        fs.create_dir(shard_dir)
        with fs.open_output_stream(f"{shard_dir}/{idempotency_key}") as receipt_file:
            receipt_file.write(json.dumps(response).encode())
        return response

    with ThreadPoolExecutor(service.requests_per_task) as pool:
        for batch in batches:
            if responses := list(
                filter(
                    None,
                    pool.map(
                        fetch_response,
                        batch["brief_id"].tolist(),
                        batch["request_json"],
                    ),
                )
            ):
                yield pd.DataFrame(responses).astype(
                    {"status": "Int32", "received_at": "datetime64[us]"}
                )
