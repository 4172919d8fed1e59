"""Graders: callables that map an item's name, category and sub-category to a raw reply.

A grader runs on the executors and may raise; the grading job records the failure and continues.
"""

from __future__ import annotations

import json
import os
import re
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from http import HTTPStatus

from pyspark.sql import SparkSession

from trayline.functions.grades import PROMPT_TEMPLATE

Grader = Callable[[str, str, str], str]

# Keywords that determine a grade without a model. Unhealthy keywords take precedence.
UNHEALTHY_WORDS = frozenset({"soda", "energy", "candy", "fried"})
HEALTHY_WORDS = frozenset({"water", "unsweetened", "coffee", "fruit", "vegetable"})
MAX_GRADABLE_NAME_LENGTH = 200

URL_SETTING = "spark.trayline.grader.url"
MODEL_SETTING = "spark.trayline.grader.model"


def grader_name(grader: Grader) -> str:
    """Identify a grader across runs: by qualified name for a function, otherwise by ``repr``."""
    if hasattr(grader, "__qualname__"):
        return f"{grader.__module__}.{grader.__qualname__}"
    return repr(grader)


def keyword_grader(item_name: str, category: str, sub_category: str) -> str:
    """Grade an item offline by keyword matching, returning only "a", "e" or "unsure"."""
    if len(item_name) > MAX_GRADABLE_NAME_LENGTH:
        raise ValueError("The name is a note rather than a product.")
    text = f"{item_name} {category} {sub_category}"
    words = {word.lower() for word in re.findall("[A-Za-z]+", text)}
    if words & UNHEALTHY_WORDS:
        return "e"
    return "a" if words & HEALTHY_WORDS else "unsure"


@dataclass(frozen=True)
class HostedModelGrader:
    """Grader that prompts a language model through a chat-completions HTTP endpoint.

    The access token is read on the executor from the environment variable ``token_variable``, so it
    never appears in a query plan or log. Timeouts, rate limits and server errors are retried with
    exponential backoff.
    """

    url: str | None
    model: str | None
    token_variable: str = "TRAYLINE_GRADER_TOKEN"
    timeout_seconds: float = 60
    attempts: int = 3
    pause_seconds: float = 1

    @classmethod
    def from_session(cls, spark: SparkSession) -> HostedModelGrader:
        """Create a grader from the endpoint and model in the Spark session config."""
        return cls(
            spark.conf.get(URL_SETTING, None), spark.conf.get(MODEL_SETTING, None)
        )

    def __call__(self, item_name: str, category: str, sub_category: str) -> str:
        prompt = PROMPT_TEMPLATE % (item_name, category, sub_category)
        for attempt in range(self.attempts - 1):
            try:
                return self._ask(prompt)
            except OSError as error:
                if not _is_retryable(error):
                    raise
                time.sleep(self.pause_seconds * 2**attempt)
        return self._ask(prompt)

    def _ask(self, prompt: str) -> str:
        body = {"model": self.model, "messages": [{"role": "user", "content": prompt}]}
        request = urllib.request.Request(self.url, json.dumps(body).encode())
        request.add_header("Content-Type", "application/json")
        if token := os.environ.get(self.token_variable):
            request.add_unredirected_header("Authorization", f"Bearer {token.strip()}")
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]


def _is_retryable(error: OSError) -> bool:
    if not isinstance(error, urllib.error.HTTPError):
        return True
    return error.code == HTTPStatus.TOO_MANY_REQUESTS or error.code >= 500
