import random
import re
import time

import pytest

from storyrank.llm import secrets
from storyrank.llm.automaton import compile_patterns, parse

# The credentials in these tests are made up.
ASSIGN = re.compile(r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"""
                    r"""|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
BITS = ["token", "Secret", "api_key", "apikey", "=", ":", " ", '"', "'", "=", "abcdef", "deadbeef01234567", "AKIA", "ABCDEFGH12345678",
        "é", "x", "password", "ſecret", "ghp_", "\n", "-", "eyJ", "."]


def brute(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(secrets.BASE_KINDS[k], a, b) for a, k, b in sorted(found)]


def test_base_kinds_against_regular_expressions():
    scanner, r, n = secrets.load_scanner(secrets.RULES), random.Random(1), 0
    for _ in range(20_000):
        text = "".join(r.choice(BITS) for _ in range(r.randint(0, 14)))
        want = brute(text)
        assert [s for s in scanner.spans(text) if s[0] in secrets.BASE_KINDS] == want
        n += len(want)
    assert n > 1000


def test_other_kinds():
    text = "é -----BEGIN RSA PRIVATE KEY----- ghp_" + "a1B2" * 9 + " xoxb-123456789012 eyJhb.eyJzd.c_-9"
    found = {kind: text[a:b] for kind, a, b in secrets.load_scanner(secrets.RULES).spans(text)}
    assert found == {"private_key": "-----BEGIN RSA PRIVATE KEY-----", "code_host": "ghp_" + "a1B2" * 9,
                     "chat_bot": "xoxb-123456789012", "web_token": "eyJhb.eyJzd.c_-9"}


BODY = ["MIIEowIBAAKCAQEA" + "q7+/" * 12, "Zx9/" * 16, "k3Y="]
LOCKED = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B2C3D4E5F6071", ""]


@pytest.mark.parametrize("newline", ["\n", "\r\n", "\\n", " ", "\n    ", '\\n" +\n  "'])
@pytest.mark.parametrize("headers", [[], LOCKED])
@pytest.mark.parametrize("end", [["-----END RSA PRIVATE KEY-----"], []])
def test_private_keys_are_found_whole(newline, headers, end):
    key = newline.join(["-----BEGIN RSA PRIVATE KEY-----", *headers, *BODY, *end])
    spans = secrets.load_scanner(secrets.RULES).spans(f"é {key}\n\n(é) {key}\n-----BEGIN CERTIFICATE-----")
    assert [(a, b) for kind, a, b in spans if kind == "private_key"] == [(2, 2 + len(key)), (8 + len(key), 8 + 2 * len(key))]


def test_text_behind_a_lone_key_header_stays():
    text = "A file with -----BEGIN PRIVATE KEY----- in its first line\nholds a key."
    assert secrets.load_scanner(secrets.RULES).spans(text) == [("private_key", 12, 39)]


def test_prose_between_the_lines_of_a_key_stays():
    first, last = "-----BEGIN PRIVATE KEY-----", "-----END PRIVATE KEY-----"
    text = f"It starts with {first} and then, after some base64 lines, ends with {last} as a rule."
    assert secrets.load_scanner(secrets.RULES).spans(text) == [("private_key", 15, 15 + len(first))]


@pytest.mark.parametrize("text", ["token=api_key:" + "n" * 1_000_000, "token=api_key:" * 50_000, "-----BEGIN PRIVATE KEY----- " * 30_000,
                                  "token='" * 100_000, "0123456789abcdef" * 60_000, "eyJ" * 300_000])
def test_long_texts_take_linear_time(text):
    begun = time.process_time()
    found = secrets.load_scanner(secrets.RULES).spans(text)
    assert time.process_time() - begun < 20
    assert [s for s in found if s[0] in secrets.BASE_KINDS] == brute(text)


def test_automata_are_minimal():
    # Two ways to write one language give equally many states.
    sizes = [len(compile_patterns([parse(p)], anywhere=False).table) for p in ("(ab|ac)+", "(a(b|c))(a[bc])*")]
    assert sizes == [4, 4]


def test_redaction(spark):
    key = "token=abcdef123456"
    rows = [(1, None), (2, ""), (3, f"é {key} and {key}!"), (3, f"é {key} and {key}!"), (4, key), (5, "secret=" + "0a" * 20 + " end"), (6, "plain"),
            (7, "\n".join(["my key:", "-----BEGIN PRIVATE KEY-----", *BODY, "-----END PRIVATE KEY-----", "bye"]))]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, secrets string, row string")
    clean = secrets.redact_secrets(df)
    assert clean.columns == df.columns
    assert [r.text for r in clean.collect()] == [None, "", "é [secret] and [secret]!", "é [secret] and [secret]!", "[secret]", "[secret] end", "plain",
                                                 "my key:\n[secret]\nbye"]
    assert secrets.find_secrets(df.limit(0)).collect() == []
