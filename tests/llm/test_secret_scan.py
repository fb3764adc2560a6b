"""Tests for secret detection and redaction. All credentials are synthetic."""

import hashlib
import re
import time
from random import Random

import pytest

from tests.helpers import assert_rows_equal, read_records
from tests.llm.corpora import (
    create_documents_df,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
    write_corpus,
)
from weirhouse.llm import queries
from weirhouse.llm.assignments import find_sensitive_literals
from weirhouse.llm.secret_scan import find_secrets, redact_secrets

# Each rule is (regex, capture group to check, minimum length of that group).
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def assert_spans_match_reference(spark, corpus: str) -> None:
    texts = {
        row["doc_id"]: row["text"] or "" for row in read_records(corpus, "documents")
    }
    report = queries.secret_report(spark, corpus).collect()
    assert sorted(row.doc_id for row in report) == sorted(texts)
    for row in report:
        matches = {
            kind: [
                match.span()
                for match in re.finditer(pattern, texts[row.doc_id])
                if len(match[group]) >= min_length
            ]
            for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        }
        spans = sorted(
            ((kind, *span) for kind in matches for span in matches[kind]),
            key=lambda span: span[1],
        )
        formatted_spans = ["{}:{}:{}".format(*span) for span in spans]
        assert row[1:5] == (
            *map(len, matches.values()),
            hashlib.sha256(",".join(formatted_spans).encode()).hexdigest(),
        )
        assert re.findall("(?:assign|access|hex)[0-9:]+", row.spans) == formatted_spans


def test_report_contains_rule_based_spans(spark, corpus):
    assert_spans_match_reference(spark, corpus)


def test_rule_based_spans_match_reference_regexes_on_fuzzed_text(spark, tmp_path):
    fragments = [
        *"=: \"'é😀\n",
        "Token",
        "api_key",
        "APIKEY=",
        "ſecret",
        "0123abcd",
        "AKIA",
        "ZZZZ999",
    ]
    docs = [
        (seed, "".join(Random(seed).choices(fragments, k=60)), None, None, None)
        for seed in range(500)
    ]
    assert_spans_match_reference(spark, write_corpus(tmp_path, {"documents": docs}))


def test_traces_literals_to_sensitive_names_across_syntaxes(spark):
    secrets_by_text = {
        'a = "Zq7!rT"\nb = a + "9#xLw2"\ndb_password = b\ncolour = "Zq7!rT9#xLw2"': [
            "Zq7!rT",
            "9#xLw2",
        ],
        '{"user": "root", "clientSecret": "n0t-Re4l!at@all"}': ["n0t-Re4l!at@all"],
        "db:\n  pwd: Hunter2!Hunter2\n  host: db.internal": ["Hunter2!Hunter2"],
        'PART=Xy7_madeUp99\nexport API_KEY="${PART}"': ["Xy7_madeUp99"],
        "<config><password>m4de Up</password><passphrase>M4de-up-Phr4se</passphrase></config>": [
            "M4de-up-Phr4se"
        ],
        "const signingKey: string = `k3y~made~UP`;": ["k3y~made~UP"],
        "$first = 'Ab3$'; $c = ['auth' => $first . 'madeUp77'];": ["Ab3$", "madeUp77"],
        "connect(host='h', password='p@ss w0rd, made up')": ["p@ss w0rd, made up"],
        "Authorization: Bearer m4deUp.t0ken.Value": ["m4deUp.t0ken.Value"],
        'x = "Old!value123"\nx = "New!value456"\ntoken := x': ["New!value456"],
        '#define DB_PASSWORD "M4de!up-in-C"\nENV API_TOKEN M4de!up-in-image': [
            "M4de!up-in-C",
            "M4de!up-in-image",
        ],
        'String s = "M4de!up-in-Java"; source.setPassword(s); source.setUser("M4de!up-user");': [
            "M4de!up-in-Java"
        ],
        'props.setProperty("db.password", "M4de!up-property")': ["M4de!up-property"],
        'found = os.getenv("API_KEY", "M4de!up-default")': ["M4de!up-default"],
        '<add key="Smtp2Password" value="M4de!up-in-XML"/>': ["M4de!up-in-XML"],
        "- name: DB_PASSWORD\n  value: M4de!up-in-pod\n- name: HOST\n  value: M4de!up-host": [
            "M4de!up-in-pod"
        ],
        "tls:\n  private_key: |\n    M4deUp+line1\n    M4deUp/line2\n  port: 1": [
            "M4deUp+line1\n    M4deUp/line2"
        ],
        'signing_key = """\nM4deUp+line1\nM4deUp/line2\n"""': [
            "M4deUp+line1\nM4deUp/line2"
        ],
        'a = "M4de!u"\na += "p-P1ece"\nsecret <- a': ["M4de!u", "p-P1ece"],
        'config = """\nhost = h\npassword = M4de!up-within\n"""': ["M4de!up-within"],
        'client.set_options(password="M4de!up-keyword")': ["M4de!up-keyword"],
    }
    negatives = [
        "password = read_password()",
        'token = os.environ["TOKEN"]',
        "password: ${VAULT_PASSWORD}",
    ]
    negatives += [
        'api_key = "your-key-goes-here"',
        'password_file = "/run/Secrets/db1"',
        "token = self.next_token",
    ]
    negatives += ["secret == other", "pass: no", "token = " + "😀" * 20]
    negatives += [
        'fields("password", "Display_Name2")',
        "user.setPassword(read_password())",
    ]
    for row in find_secrets(
        create_documents_df(spark, enumerate([*secrets_by_text, *negatives]))
    ).collect():
        literals = [
            row.text[span.start : span.end]
            for span in row.spans
            if span.kind == "literal"
        ]
        assert literals == secrets_by_text.get(row.text, [])


def test_overlapping_spans_are_masked_once(spark):
    docs_df = create_documents_df(
        spark, [(1, '😀 token = "0123456789abcdef01" end'), (2, None), (3, "")]
    )
    assert_rows_equal(
        redact_secrets(docs_df), [(1, '😀 [assign]" end'), (2, None), (3, "")]
    )


def test_handles_long_texts_null_ids_duplicate_rows_and_conflicting_columns(spark):
    expected_counts = {
        "z" * 300_000 + '\npwd = "M4de!up-value"': 1,
        'a="' * 50_000: 0,
        "f" * 100_000: 1,
        None: 0,
        "": 0,
    }
    rows = [(None, text) for text in expected_counts] + [(1, ""), (1, "")]
    actual = check_and_drop_conflicting_columns(
        find_secrets(add_conflicting_columns(create_documents_df(spark, rows), "spans"))
    )
    assert len(actual) == len(rows) and all(
        len(row["spans"]) == expected_counts[row["text"]] for row in actual
    )


def test_exponentially_growing_value_is_not_materialized():
    ((_, _, value, target, _, _),) = find_sensitive_literals(
        'a = "x1"\n' + "a = a + a\n" * 5000 + "secret = a"
    )
    assert (value, target) == ("x1", "secret")


@pytest.mark.parametrize(
    "piece",
    ['a="""', "a=` ", "a= \\`", "a: |\n ", "setA( ", "name: a value: ", " ", "\n"],
)
def test_unclosed_and_repeated_syntax_takes_linear_time(piece):
    start_time = time.process_time()
    assert find_sensitive_literals("a='''x" + piece * 100_000) == []
    assert time.process_time() - start_time < 10
