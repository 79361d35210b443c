"""Request billing field mappings from a hosted language model.

This sends captions and sample rows, which contain payroll data, to an external service. Nothing is sent
unless an endpoint is configured; without one, every request is marked as failed and sheets fall back to
the standard positions.
"""

import http.client
import json
import os
import random
import time
import urllib.error
import urllib.request
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.mapping.replies import sample_sheets
from ledgerloom.operators.sheets import assign_unique_column_names
from ledgerloom.session import materialize
from ledgerloom.sinks.store import Store

API_KEY_ENV_VAR = "LEDGERLOOM_MAPPER_API_KEY"

_MAX_BACKOFF_SECONDS = 300
_RESPONSE_COLUMNS = ("reply_text", "model", "error")

_FIELD_DESCRIPTIONS = {
    "workday_id": "the employee's main id",
    "cap_center": "the name of the center or department",
    "legal_entity": "the employing company",
    "classification": "Billable or Non Billable",
    "billed_status": "Billed, Unbilled or Accruals",
    "ic_code": "the code of the group company that is charged",
    "invoice_no": "the invoice number",
    "emp_no_ref": "a second employee number",
    "cap_center_ref": "the code of the center",
}
_INSTRUCTION = (
    "Below are the column names and the first rows of a staff billing sheet. Find the column of each "
    f"of these fields: {json.dumps(_FIELD_DESCRIPTIONS)}. Answer with one JSON object from field to column "
    "position, counted from 0, and nothing else. Leave out fields that the sheet lacks."
)


@dataclass(frozen=True)
class ChatService:
    """Client for a chat-completions endpoint, with models listed in fallback order.

    The API key is read from ``API_KEY_ENV_VAR`` on the executors, so it never appears in a query plan or log.
    Concurrency is capped at ``tasks * calls_per_task`` requests regardless of cluster size. Rate-limit and
    server errors are retried with exponential backoff, up to a total of ``attempts`` calls per model.
    """

    endpoint: str
    models: tuple[str, ...]
    timeout_seconds: float = 60.0
    tasks: int = 16
    calls_per_task: int = 4
    attempts: int = 6
    first_pause_seconds: float = 2.0

    @classmethod
    def from_session(cls, spark: SparkSession) -> "ChatService | None":
        """The service named by ``spark.ledgerloom.mapper.endpoint`` and ``.models``, if any."""
        endpoint = spark.conf.get("spark.ledgerloom.mapper.endpoint", None)
        if not endpoint:
            return None
        return cls(
            endpoint,
            tuple(
                map(
                    str.strip,
                    spark.conf.get("spark.ledgerloom.mapper.models").split(","),
                )
            ),
        )

    def complete(self, model: str, prompt: str) -> str:
        body = {"model": model, "messages": [{"role": "user", "content": prompt}]}
        request = urllib.request.Request(
            self.endpoint,
            json.dumps(body).encode(),
            {"Content-Type": "application/json"},
        )
        if api_key := os.environ.get(API_KEY_ENV_VAR):
            request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]

    def ask(self, prompt: str) -> dict:
        """Try each model in order and return the first successful reply, along with any earlier errors."""
        errors = []
        for model in self.models:
            try:
                reply = str.strip(self._complete_patiently(model, prompt))
                return {
                    "reply_text": reply,
                    "model": model,
                    "error": "; ".join(errors) or None,
                }
            except (
                OSError,
                http.client.HTTPException,
                LookupError,
                TypeError,
                ValueError,
            ) as error:
                errors.append(f"{model}: {error}")
        return {"error": "; ".join(errors)}

    def _complete_patiently(self, model: str, prompt: str) -> str:
        for attempt in range(self.attempts - 1):
            try:
                return self.complete(model, prompt)
            except urllib.error.HTTPError as error:
                if error.code != http.client.TOO_MANY_REQUESTS and error.code < 500:
                    raise
                retry_after = (error.headers or {}).get("Retry-After", "")
                delay = max(
                    self.first_pause_seconds * 2**attempt,
                    int(retry_after) if retry_after.isdecimal() else 0,
                )
                # Add jitter so that requests that failed together do not retry at the same time.
                time.sleep(min(delay, _MAX_BACKOFF_SECONDS) * random.uniform(1, 1.5))
        return self.complete(model, prompt)


def build_prompts(sheet_rows: DataFrame) -> DataFrame:
    """Build a ``prompt`` for each sheet that has a header from the instruction, column names and sample rows."""
    sorted_samples = F.sort_array(F.collect_list(F.struct("sample_no", "sample_json")))
    samples = (
        sample_sheets(sheet_rows)
        .groupBy("workbook_id")
        .agg(sorted_samples["sample_json"].alias("rows"))
    )
    prompt = F.concat_ws("\n", F.lit(_INSTRUCTION), F.to_json("column_names"), "rows")
    return (
        assign_unique_column_names(sheet_rows)
        .join(samples, "workbook_id", "left")
        .select("workbook_id", prompt.alias("prompt"))
    )


def request_mappings(
    sheet_rows: DataFrame, service: ChatService | None, cache: Store | None = None
) -> DataFrame:
    """Request one reply for each sheet that has a header.

    The result has the ``mapping_replies`` schema plus ``prompt``, ``model`` and ``error``.

    Args:
        cache: stores successful replies by prompt digest, so that a rerun sends only uncached prompts.
    """
    prompts = build_prompts(sheet_rows)
    if service is None:
        null_response = dict.fromkeys(_RESPONSE_COLUMNS, F.lit(None).cast("string"))
        replies = prompts.withColumns(
            null_response | {"error": F.lit("no endpoint configured")}
        )
    else:
        prompts = materialize(prompts.withColumn("digest", F.sha2("prompt", 256)))
        replies = prompts.join(
            _fetch_responses(prompts, service, cache), "digest"
        ).drop("digest")
    replied_at = F.current_timestamp()
    return materialize(
        replies.withColumns(
            {
                "reply_id": F.xxhash64("workbook_id", replied_at),
                "replied_at": replied_at,
            }
        )
    )


def _fetch_responses(
    prompts: DataFrame, service: ChatService, cache: Store | None
) -> DataFrame:
    """Fetch a response per distinct prompt. Responses are materialized so that reuse does not repeat paid API calls."""

    def request_completions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        response_type = pa.struct(dict.fromkeys(_RESPONSE_COLUMNS, pa.string()))
        with ThreadPoolExecutor(service.calls_per_task) as pool:
            for batch in batches:
                yield pa.array(
                    list(pool.map(service.ask, batch.to_pylist())), response_type
                )

    completion_udf = F.arrow_udf(
        request_completions, ", ".join(f"{name} string" for name in _RESPONSE_COLUMNS)
    ).asNondeterministic()
    pending_prompts = prompts.select("digest", "prompt").distinct()
    if cache and cache.latest():
        pending_prompts = pending_prompts.join(cache.read("replies"), "digest", "anti")
    completions = pending_prompts.repartition(service.tasks, "prompt").withColumn(
        "outcome", completion_udf("prompt")
    )
    responses = materialize(completions.select("digest", "outcome.*"))
    if not cache:
        return responses
    with cache.commit() as commit:
        commit.write("replies", responses.filter(F.isnotnull("reply_text")))
    cache.fold_tables("replies")
    return cache.read("replies").unionByName(responses.filter(F.isnull("reply_text")))
