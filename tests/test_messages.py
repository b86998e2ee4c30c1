"""Tests for parsing till messages. All payloads, including the malformed ones, are synthetic."""

from decimal import Decimal as D

from tillhouse.operators.messages import parse_messages
from tillhouse.sources.readers import literal_rows

VALID_MESSAGES = {
    "1;2;3;4;5;6.5;7.25": (1, 2, 3, 4, 5, D("6.50"), D("7.25"), False),
    "1;2;3;4;5;6": (1, 2, 3, 4, 5, 6, 0, True),
    "1;2;3;4;5;6;": (1, 2, 3, 4, 5, 6, None, False),
    " 1 ; 2 ;3;4;5;6 ;   ": (1, 2, 3, 4, 5, 6, None, False),
    "000000000001;02;3;4;5;06.00;007": (1, 2, 3, 4, 5, 6, 7, False),
    " " * 50_000 + "1;2;3;4;5;6": (1, 2, 3, 4, 5, 6, 0, True),
    "1;2;3;4;99999999;6;999.99": (1, 2, 3, 4, 99_999_999, 6, D("999.99"), False),
    "1;2;3;4;5;9999999999.99": (1, 2, 3, 4, 5, D("9999999999.99"), 0, True),
}

MALFORMED_MESSAGES = [
    None,
    "",
    "1;2;3;4;5",
    "1;2;3;4;5;6;7;",
    "1;2;3;4;;6",
    "+1;2;3;4;5;6",
    "1;2;3;4;-5;6",
    "1;2;3;4;5;.5",
    "1;2;3;4;5;6.",
    "1;2;3;4;5;6.125",
    "1;2;3;4;5;6,5",
    "1;2;3;4;5.0;6",
    "1;2;3;4;5;6e1",
    "1;2;3;4;5;6\t",
    "1;2;3;4;5;6\n",
    "1;2;3;4;5;\u00a06",
    '"1";2;3;4;5;6',
    "1;２;3;4;5;6",
    "1 1;2;3;4;5;6",
    "0000000000001;2;3;4;5;6",
    "1;2;3;4;100000000;6",
    "1;2;3;4;5;6;1000",
    "1;2;3;4;5;6;" + " " * 200_000 + "x",
]


def parse_payloads(spark, payloads):
    messages_df = literal_rows(
        spark, [(payload,) for payload in payloads], "payload string"
    )
    return {row[0]: tuple(row[1:]) for row in parse_messages(messages_df).collect()}


def test_parses_valid_payloads_and_defaults_only_omitted_discount(spark):
    assert parse_payloads(spark, VALID_MESSAGES) == {
        payload: (True, *values) for payload, values in VALID_MESSAGES.items()
    }


def test_malformed_payloads_are_flagged_and_parse_to_nulls(spark):
    assert parse_payloads(spark, MALFORMED_MESSAGES) == dict.fromkeys(
        MALFORMED_MESSAGES, (False, *[None] * 7, False)
    )
