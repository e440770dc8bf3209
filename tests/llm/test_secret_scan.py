import hashlib
import random
import re
from collections import Counter

import pytest

from starmart.llm import trigrams

# All credentials here are dummy test values and grant no access.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP" * 2
FRAGMENTS = [
    *(
        "token",
        "ApI_kEy",
        "PASSWD",
        "secret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "😀",
        "é",
        "short",
    ),
    *(
        "made-up-value",
        HEX,
        HEX[:-1],
        ACCESS,
        ACCESS[:-1],
        "ghp_" + "x" * 36,
        "Bearer ",
    ),
    *("ftp://nobody:made-up@host", "xoxb-" + "0" * 10),
]


def collect_spans(df):
    return Counter((doc_id, tuple(map(tuple, spans))) for doc_id, spans in df.collect())


def normalize_query(query):
    return query and sorted(
        sorted(sorted(clause) for clause in clauses) for clauses in query
    )


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("AKIA[A-Z0-9]+", [[["AKI"], ["KIA"]]]),
        ("ab_?c|xyz", [[["ab_"], ["b_c"]], [["abc"]], [["xyz"]]]),
        ("(?i)a1[23]", [[["A12", "A13", "a12", "a13"]]]),
        ("abc.*def", [[["abc"], ["def"]]]),
        ("xab+cd", [[["xab"]]]),
        ("[0-9a-f]{32,}", None),
        ("token|id", None),
        ("(abc)*x", None),
    ],
)
def test_query_contains_only_required_trigrams(pattern, query):
    assert normalize_query(trigrams.build_trigram_query(pattern)) == query
