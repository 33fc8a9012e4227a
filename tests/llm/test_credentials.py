"""Tests for credential detection and masking.

High-confidence patterns are always reported; weak ones require a complementary match nearby.
"""

import random
import re

from starloom.llm.credentials import find_credentials, mask_credentials
from tests.llm.corpora import collect_by_id, make_corpus, make_edge_case_texts

# All keys, passwords and hosts in this file are fake test values.
FAKE_ACCESS_KEY_ID = "AKIA" + "EXAMPLE0" * 2
FAKE_SECRET_KEY = "madeUp0" * 5 + "/Key+"
FAKE_HEX_TOKEN = "0123456789abcdef" * 2

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_spans(text: str) -> list[tuple]:
    matches = [
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def test_high_confidence_spans_match_reference_regex_scan(spark):
    rng = random.Random(6)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "toKen",
        "=",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
    ]
    fragments += [
        "😀",
        "é",
        "\r\n\n",
        "abcde",
        "x",
        FAKE_HEX_TOKEN,
        FAKE_HEX_TOKEN[:23],
        FAKE_ACCESS_KEY_ID,
        FAKE_ACCESS_KEY_ID[:19],
        "AKIA",
    ]
    texts = {
        n: "".join(rng.choices(fragments, k=rng.randrange(40))) for n in range(400)
    }
    texts |= make_edge_case_texts(6) | {
        400: 'token=token: "abcdefgh"',
        401: f"😀 user=a token={FAKE_HEX_TOKEN} " * 3000,
    }
    texts[402] = f"{texts[2**63 - 1]} secret=at-the-very-end"

    actual = collect_by_id(find_credentials(make_corpus(spark, texts)))
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        high_confidence_spans = [
            span for span in actual[doc_id]["spans"] if span["certain"]
        ]
        assert [
            (s["kind"], s["start"], s["end"]) for s in high_confidence_spans
        ] == reference_spans(text or "")


def test_weak_candidates_require_complementary_match_in_scope(spark, as_if_large):
    cases = {
        f"é {FAKE_SECRET_KEY}": [],
        "user=ann host=db.example see https://docs.example": [],
        f"pwd=abc {FAKE_SECRET_KEY}": [],
        f"😀 {FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}": [("opaque", FAKE_SECRET_KEY)],
        f"{FAKE_ACCESS_KEY_ID}{' ' * 200}{FAKE_SECRET_KEY}": [
            ("opaque", FAKE_SECRET_KEY)
        ],
        f"{FAKE_ACCESS_KEY_ID}{' ' * 201}{FAKE_SECRET_KEY}": [],
        f"{FAKE_SECRET_KEY}{' ' * 201}{FAKE_ACCESS_KEY_ID}": [],
        f"{FAKE_ACCESS_KEY_ID}\n \r\n{FAKE_SECRET_KEY}": [],
        "[one]\nuser=ann\n[two]\npwd=abc": [],
        "DB_USER=ann\ntoken=abc": [("account", "USER=ann"), ("assign", "token=abc")],
        f"host: db.example:5432 {FAKE_HEX_TOKEN}": [("host", "host: db.example:5432")],
        "pg://ann:pw1@db.example/x": [
            ("url_password", "ann:pw1"),
            ("url", "ann:pw1@db.example"),
        ],
    }
    actual = collect_by_id(find_credentials(make_corpus(spark, dict(enumerate(cases)))))
    for doc_id, (text, expected) in enumerate(cases.items()):
        weak_spans = [span for span in actual[doc_id]["spans"] if not span["certain"]]
        linked_matches = [
            (s["kind"].removeprefix("linked_"), text[s["start"] : s["end"]])
            for s in weak_spans
        ]
        assert linked_matches == expected, text


def test_masks_only_credential_values(spark):
    cases = {
        None: None,
        "": "",
        "Note: nothing = secret here": "Note: nothing = secret here",
        FAKE_HEX_TOKEN: "#",
        f"{FAKE_ACCESS_KEY_ID}{FAKE_HEX_TOKEN[10:]}{FAKE_HEX_TOKEN} é": "# é",
        f'😀 token = "{FAKE_HEX_TOKEN}" é {FAKE_HEX_TOKEN}.': '😀 token = "#" é #.',
        f"secret=x-{FAKE_HEX_TOKEN}-y, then {FAKE_HEX_TOKEN}": "secret=#, then #",
        "user=ann pwd=abc": "user=# pwd=#",
    }
    masked = collect_by_id(
        mask_credentials(make_corpus(spark, dict(enumerate(cases))), "#", lang="string")
    )
    assert [masked[n]["text"] for n in range(len(cases))] == list(cases.values())
    assert {row["lang"] for row in masked.values()} == {"en"}
