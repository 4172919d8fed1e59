"""Test the command-line interface and shuffle partition tuning."""

import inspect
from pathlib import Path
from unittest.mock import Mock

import pytest
from trayline.catalog import QUERIES
from trayline.cli import main
from trayline.session import tune_shuffle_partitions
from trayline.sources.schemas import MENU_CATEGORIES, SchemaError


def test_list_prints_all_queries(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    for query in QUERIES.values():
        inspect.signature(query).bind("spark", "data_dir")


def test_describe_prints_description_and_parameters(capsys):
    main(["describe", "top_pairs"])
    assert capsys.readouterr().out.endswith("wins a tie.\n\nParameters: k\n")


@pytest.mark.parametrize(
    ("configured", "input_bytes", "chosen"),
    [(None, 10, [8]), (None, 1 << 40, [65536]), ("5", 10, [])],
)
def test_shuffle_partitions_scale_with_input_unless_configured(
    configured, input_bytes, chosen
):
    session = Mock(
        **{"conf.get.return_value": configured, "sparkContext.defaultParallelism": 8}
    )
    tune_shuffle_partitions(session, input_bytes)
    assert [call.args[1] for call in session.conf.set.call_args_list] == chosen
