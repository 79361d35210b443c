"""Tests for column mapping with a hosted model. The endpoint, API key and replies are fake, so no network is used."""

import io
import json
import time
import urllib.error
import urllib.request

from ledgerloom.jobs.workbooks import run_workbooks
from ledgerloom.mapping.hosted import API_KEY_ENV_VAR, ChatService, request_mappings
from ledgerloom.mapping.strategies import make_service_mapper
from ledgerloom.plans.mapping import hosted_model_mapping
from ledgerloom.sinks.store import Store
from tests.support.builders import make_data_row, sheet, sheet_rows
from tests.support.tables import to_dataframe, collect_sorted_tuples, write_tables

ENDPOINT = "https://mapper.invalid/v1/chat/completions"


def test_falls_back_to_second_model_when_first_fails(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        if len(requests) == 1:
            raise TimeoutError("too slow")
        return io.BytesIO(
            json.dumps({"choices": [{"message": {"content": " {} "}}]}).encode()
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setenv(API_KEY_ENV_VAR, "made-up-key")
    result = ChatService(ENDPOINT, ("quick", "steady", "unused")).ask("Where?")
    assert result == {"reply_text": "{}", "model": "steady", "error": "quick: too slow"}
    assert json.loads(requests[1].data) == {
        "model": "steady",
        "messages": [{"role": "user", "content": "Where?"}],
    }
    assert requests[1].get_header("Authorization") == "Bearer made-up-key"


def test_retries_rate_limits_and_server_errors_but_not_forbidden(monkeypatch):
    error_responses = [(429, {"Retry-After": "30"}), (503, {}), (403, {}), (429, {})]
    delays = []

    def fake_urlopen(request, timeout):
        if error_responses:
            status, headers = error_responses.pop(0)
            raise urllib.error.HTTPError(ENDPOINT, status, "no", headers, None)
        return io.BytesIO(
            json.dumps({"choices": [{"message": {"content": "{}"}}]}).encode()
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(time, "sleep", delays.append)
    result = ChatService(ENDPOINT, ("quick", "steady")).ask("Where?")
    assert result == {
        "reply_text": "{}",
        "model": "steady",
        "error": "quick: HTTP Error 403: no",
    }
    assert all(
        min_delay <= delay <= 1.5 * min_delay
        for min_delay, delay in zip([30, 4, 2], delays, strict=True)
    )


def test_rerun_requests_only_missing_mappings(spark, output):
    class FakeChatService(ChatService):
        def complete(self, model, prompt):
            if model == "first" and "LATE" in prompt:
                raise ConnectionError("no route")
            return "{}"

    rows = to_dataframe(
        spark,
        "sheet_rows",
        sheet_rows(
            {1: sheet(make_data_row(1)), 2: sheet(make_data_row(1, workday_id="LATE"))}
        ),
    )
    for model, expected_models in (
        ("first", ["first", None]),
        ("second", ["first", "second"]),
    ):
        replies = request_mappings(
            rows, FakeChatService(ENDPOINT, (model,), tasks=2), Store(spark, output)
        )
        assert collect_sorted_tuples(replies, "workbook_id", "model") == list(
            enumerate(expected_models, 1)
        )


def test_run_uses_reply_and_falls_back_to_standard_mapping_when_all_models_fail(
    spark, output
):
    class FakeChatService(ChatService):
        def complete(self, model, prompt):
            if "MOVED" not in prompt:
                raise ConnectionError("no route")
            return '```json\n{"workday_id": 3, "cap_center": 2, "legal_entity": 1, "classification": 0}\n```'

    reordered_row = ["Billable", "Example Ltd", "Finance", "MOVED", *[None] * 10, "7"]
    rows = to_dataframe(
        spark,
        "sheet_rows",
        sheet_rows({1: sheet(reordered_row), 2: sheet(make_data_row(3))}),
    )
    run = run_workbooks(
        rows,
        output,
        map_sheets=make_service_mapper(
            FakeChatService(ENDPOINT, ("quick", "steady"), tasks=2)
        ),
    )
    assert collect_sorted_tuples(run.log, "workbook_id", "mapping_source") == [
        (1, "reply"),
        (2, "standard"),
    ]
    debits = collect_sorted_tuples(
        run.lines.filter("line_no = 1"), "amount", "ref_key_1", "ref_key_3"
    )
    assert debits == [(-7, "UNKNOWN", "MOVED"), (-3, "IC_A", "E1")]


def test_builds_prompts_and_uses_standard_positions_without_endpoint(spark, tmp_path):
    billing_sheet = sheet(
        *(make_data_row(1, workday_id=f"EMPLOYEE-{n}") for n in range(5))
    )
    [row] = hosted_model_mapping(
        spark, write_tables(tmp_path, sheet_rows=sheet_rows({1: billing_sheet}))
    ).collect()
    _, header_json, *samples = row.prompt.split("\n")
    assert json.loads(header_json) == billing_sheet[2]
    assert [json.loads(sample)["Column 0"] for sample in samples] == [
        "EMPLOYEE-0",
        "EMPLOYEE-1",
        "EMPLOYEE-2",
    ]
    assert (row.error, row.mapping_source, row.invoice_no_col) == (
        "no endpoint configured",
        "standard",
        82,
    )


def test_builds_service_from_session_config(spark, with_settings):
    with_settings(
        {
            "spark.ledgerloom.mapper.endpoint": ENDPOINT,
            "spark.ledgerloom.mapper.models": "quick, steady",
        }
    )
    assert ChatService.from_session(spark) == ChatService(ENDPOINT, ("quick", "steady"))
