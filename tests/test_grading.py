"""Tests for the keyword and hosted graders, including retries and failures."""

import io
import json
import threading
import time
import urllib.error
import urllib.request
from dataclasses import replace

import pytest
from trayline.plans.nutrition.graders import HostedModelGrader, keyword_grader
from trayline.plans.nutrition.log import GRADE_KEY

# Dummy endpoint; the reserved .invalid TLD never resolves.
ENDPOINT = "https://grader.invalid/chat"


@pytest.fixture
def items(spark):
    rows = [
        (i, name, "Food", "")
        for i, name in enumerate(["a", "a", " b\n", "maybe", "down"])
    ]
    return spark.createDataFrame(rows, ["item_id", *GRADE_KEY])


def test_keyword_grader():
    assert keyword_grader("Fried-Fruit", "Food", "") == "e"
    assert keyword_grader("Still", "Beverage", "WATER") == "a"
    assert keyword_grader("Watermelon", "Food", "Fruits") == "unsure"
    with pytest.raises(ValueError):
        keyword_grader("x" * 201, "Food", "")


@pytest.fixture
def endpoint(monkeypatch):
    """Mock ``urlopen`` to serve queued HTTP error codes or replies and record each request."""
    responses, requests = [], []

    def mock_urlopen(request, timeout):
        requests.append(request)
        response = responses.pop(0)
        if isinstance(response, int):
            raise urllib.error.HTTPError(
                request.full_url, response, "refused", {}, None
            )
        return io.StringIO(
            json.dumps({"choices": [{"message": {"content": response}}]})
        )

    monkeypatch.setattr(urllib.request, "urlopen", mock_urlopen)
    return responses, requests


def test_hosted_grader_sends_prompt_and_retries_transient_errors(endpoint, monkeypatch):
    responses, requests = endpoint
    responses.extend([429, 503, " b"])
    # Dummy token, not a real credential.
    monkeypatch.setenv("TRAYLINE_GRADER_TOKEN", "made-up")
    grader = HostedModelGrader(ENDPOINT, "some-model", pause_seconds=0)

    assert grader("100% Juice", "Beverage", "Juice") == " b"
    body = json.loads(requests[-1].data)
    assert body["model"] == "some-model"
    assert "100% Juice" in body["messages"][0]["content"]
    assert requests[-1].get_header("Authorization") == "Bearer made-up"


@pytest.mark.parametrize("errors", [[401], [500, 500, 500]])
def test_hosted_grader_raises_on_non_retryable_error_or_exhausted_retries(
    endpoint, errors
):
    responses, requests = endpoint
    responses.extend(errors)
    with pytest.raises(urllib.error.HTTPError):
        HostedModelGrader(ENDPOINT, "some-model", pause_seconds=0)(
            "Tea", "Beverage", "Tea"
        )
    assert len(requests) == len(errors)
