"""Pseudonyms on very long pieces and on prose. All personal data is made up for the tests."""

import pytest

from authwatch.llm.pii import KEY_SETTING, pseudonymize, session_key

LONG = {
    "mail": "x@" + "a." * 500_000 + "a",
    "mailbox": "a.b-" * 250_000 + "@example.org",
    "secret": "token=" + "a1.-" * 250_000,
    "quoted": 'secret: "' + "a\\\\" * 300_000 + '"',
    "stops": "password: " + ".,;" * 300_000,
    "phone": "+1 23 45 67 " * 80_000,
    "digits": "1234 " * 200_000,
    "address": "1.2.3." * 160_000,
    "slashes": "12/12/" * 160_000,
}


def _rewritten(spark, texts: list) -> list:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in pseudonymize(docs, "a key for tests").orderBy("doc_id").collect()]


@pytest.mark.parametrize("name", LONG)
def test_a_megabyte_of_repeated_pieces_passes(spark, name):
    text = LONG[name]
    found, after = _rewritten(spark, [f"Start {text} end.", "Write to jo@example.org."])
    assert found.startswith("Start ") and found.endswith(" end.")
    assert after != "Write to jo@example.org." and "@" in after


def test_prose_after_a_label_stays(spark):
    prose = ["Top secret: information about the harvest.", "The token: parameters, and more.", "", None, "secret:"]
    assert _rewritten(spark, prose) == prose


@pytest.mark.parametrize("text", ["token: abcd1234efgh", 'secret: "information"', "password: correcthorse", "api_key=AbCd-EfGh_IjKl"])
def test_secrets_are_replaced(spark, text):
    value = text.split(": ")[-1].split("=")[-1].strip('"')
    assert value not in _rewritten(spark, [text])[0]


def test_a_session_without_a_key_draws_one(spark):
    before = spark.conf.get(KEY_SETTING, None)
    spark.conf.unset(KEY_SETTING)
    drawn = session_key(spark)
    assert len(drawn) == 64 and session_key(spark) == drawn
    spark.conf.unset(KEY_SETTING)
    assert session_key(spark) != drawn
    if before is not None:
        spark.conf.set(KEY_SETTING, before)
