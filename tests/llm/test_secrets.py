"""Secrets that stand beside others of their kind, and the spans of known forms against their plain definition."""

from __future__ import annotations

import base64
import hashlib
import json
import random
import string

from retail_marts.llm import jobs, secret_scan

LETTERS = string.ascii_letters + string.digits


def test_secrets_that_share_a_beginning_are_found():
    # All credentials here are made up for the test.
    rng = random.Random(11)
    found = total = 0
    for prefix in ("service-account-", "made_up_prefix_", "sk_live_", ""):
        for size in (20, 24, 32):
            keys = [prefix + "".join(rng.choices(LETTERS, k=size)) for _ in range(20)]
            for one, other in zip(keys[::2], keys[1::2]):
                for text in (f"key {one}\nkey {other}\n", f"keys:\n{one}\n{other}\n"):
                    redacted = secret_scan.redact(text)
                    found += (one not in redacted) + (other not in redacted)
                    total += 2
    assert found >= 0.98 * total


def test_adjoining_web_tokens_are_found():
    # All tokens here are made up for the test.
    rng = random.Random(12)
    encoded = lambda data: base64.urlsafe_b64encode(data).decode().rstrip("=")
    header = encoded(b'{"alg":"HS256","typ":"JWT"}')
    for _ in range(30):
        tokens = [f"{header}.{encoded(json.dumps({'sub': rng.randrange(10**9)}).encode())}.{encoded(rng.randbytes(32))}" for _ in range(2)]
        redacted = secret_scan.redact("".join(f"Authorization: Bearer {t}\n" for t in tokens))
        assert not any(t in redacted for t in tokens)


def test_names_that_share_a_beginning_stay():
    text = "key = settings_application_name\nkey = settings_application_version\nkey = settings_application_location\n"
    assert secret_scan.redact(text) == text


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Letter by letter, without patterns that span several parts."""
    found = []
    value = set(LETTERS + "+/_.=-")
    at = 0
    while at < len(text):
        end = None
        for word in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if "".join(c.lower() if c.isascii() else c for c in text[at : at + len(word)]) != word:
                continue
            k = at + len(word)
            k += text[k : k + 1] in ('"', "'") and k < len(text)
            while text[k : k + 1] == " ":
                k += 1
            if text[k : k + 1] not in (":", "=") or k == len(text):
                continue
            k += 1
            while text[k : k + 1] == " ":
                k += 1
            k += text[k : k + 1] in ('"', "'") and k < len(text)
            start = k
            while k < len(text) and text[k] in value:
                k += 1
            if k > start:
                end = k
                if k - start >= 6:
                    found.append(("assign", at, k))
                break
        at = end or at + 1
    for kind, letters, head, least in (("access", string.ascii_uppercase + string.digits, "AKIA", 20), ("hex", "0123456789abcdef", "", 24)):
        at = 0
        while at < len(text):
            if text.startswith(head, at) and text[at] in letters:
                k = at + len(head)
                while k < len(text) and text[k] in letters:
                    k += 1
                if k - at >= least:
                    found.append((kind, at, k))
                at = max(k, at + 1)
            else:
                at += 1
    return sorted(found, key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))


def test_known_forms_equal_their_plain_definition(spark, tmp_path):
    # Made-up pieces, many of them broken credentials.
    rng = random.Random(13)
    pieces = [
        "password", "PassWD", "secret", "toKen", "api_key", "APIKEY", "paſſword", '"', "'", " ", "  ", ":", "=", "= ", "abc", "hunter22", "a=b.c-d/e+f_", "\n",
        "AKIA", "AKIAAKIA", "ABCDEFGHIJKLMNOP", "0123456789", "deadbeef", "0a1b2c3d4e5f", "é", "😀", "\t", "key", "K",
    ]
    texts = [None, ""] + ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(1500)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    df.write.parquet(str(tmp_path / "documents.parquet"))
    seen = 0
    for row in jobs.document_secrets(spark, str(tmp_path)).collect():
        want = plain_spans(texts[row["doc_id"]] or "")
        seen += len(want)
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in want)
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest(), repr(texts[row["doc_id"]])
        counts = [sum(kind == k for k, _, _ in want) for kind in ("assign", "access", "hex")]
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == counts
        assert {s for s in listed.split(",") if s} <= set(row["spans"].split(","))
    assert seen > 500
