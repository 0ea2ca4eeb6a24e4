"""Tests for blocklist matching on synthetic URLs, using hand-written cases and a replay of the change log."""

import random
from datetime import datetime, timedelta

from aerosol_qc.llm import url_lists

CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz, pattern int"
ENTRIES_SCHEMA = "pattern string, effective_at timestamp_ntz, action string"


def day(offset: float | None) -> datetime | None:
    return None if offset is None else datetime(2024, 1, 1) + timedelta(days=offset)


def get_blocked_flags(spark, captures: list[tuple], entries: list[tuple]) -> list[bool]:
    captures_df = spark.createDataFrame(
        [(url, day(offset), i) for i, (url, offset) in enumerate(captures)],
        CAPTURES_SCHEMA,
    )
    entries_df = spark.createDataFrame(
        [(pattern, day(offset), action) for pattern, offset, action in entries],
        ENTRIES_SCHEMA,
    )
    return [
        row.blocked
        for row in url_lists.classify_captures(captures_df, entries_df)
        .sort("capture.pattern")
        .collect()
    ]


def test_blocklist_edge_cases(spark):
    entries = [
        ("bad.test", 10, "block"),
        ("bad.test", 10, "block"),
        ("BAD.test.", 100, "remove"),
        ("bad.test", 300, "Block"),
        ("https://ok.bad.test/", 20, "allow"),
        ("site.test/%61%20b/c", 0, "block"),
        ("tie.test", 5, "remove"),
        ("tie.test", 5, "block"),
        (None, 0, "block"),
        ("", 0, "block"),
        ("odd.test", None, "block"),
        ("odd.test", 0, None),
        ("odd.test", 0, "?"),
    ]
    cases = {
        ("http://bad.test", 9.99): False,
        ("http://bad.test", 10): True,
        ("bad.test/x", 99.99): True,
        ("http://bad.test", 100): False,
        ("http://bad.test", 9000): True,
        ("http://notbad.test", 50): False,
        ("HTTPS://user@WWW.Bad.Test.:8080/p?q#f", 50): True,
        ("http://bad.test@fine.test/", 50): False,
        ("http://fine.test/?to=x@bad.test", 50): False,
        ("http://" + "a." * 5000 + "bad.test" + "/b" * 5000, 50): True,
        ("http://ok.bad.test", 15): True,
        ("http://m.ok.bad.test", 25): False,
        ("http://tie.test", 5): True,
        ("http://site.test//a%20b/c/d", 1): True,
        ("http://site.test/a%20b/cd", 1): False,
        ("site.test/%zz", 1): False,
        ("http://odd.test", 1): False,
        (None, 50): False,
        ("", 50): False,
        ("http://bad.test", None): False,
    }
    assert get_blocked_flags(spark, [*cases] * 2, entries) == [*cases.values()] * 2


def test_matches_change_log_replay(spark):
    rng = random.Random(0)
    patterns_by_specificity = [
        "test",
        "a.test",
        "a.test/x",
        "a.test/x/y",
        "w.a.test",
        "w.a.test/x",
        "b.test",
    ]
    entries = [
        (
            rng.choice(patterns_by_specificity),
            rng.randrange(400),
            rng.choice(url_lists.ACTIONS),
        )
        for _ in range(90)
    ]
    hosts = ["a.test", "w.a.test", "b.test", "c.other"]
    paths = ["", "/x", "/x/y/z", "/y"]
    captures = [
        (f"{rng.choice(hosts)}{rng.choice(paths)}", rng.randrange(-9, 450))
        for _ in range(1500)
    ]

    def is_blocked(url: str, fetched_at: int) -> bool:
        sorted_entries = sorted(
            entries, key=lambda entry: (entry[1], url_lists.ACTIONS.index(entry[2]))
        )
        state = {
            pattern: action
            for pattern, effective_at, action in sorted_entries
            if effective_at <= fetched_at
        }
        host, _, path = url.partition("/")
        for pattern in reversed(patterns_by_specificity):
            suffix, slash, prefix = pattern.partition("/")
            is_match = f".{host}".endswith(f".{suffix}") and f"{path}/".startswith(
                prefix + slash
            )
            if is_match and state.get(pattern, "remove") != "remove":
                return state[pattern] == "block"
        return False

    assert get_blocked_flags(spark, captures, entries) == [
        is_blocked(*capture) for capture in captures
    ]


def test_pattern_with_many_updates_per_period(spark):
    entries = [
        ("busy.test", step / 8, ["block", "allow"][step % 2]) for step in range(801)
    ]
    steps = range(-5, 1500, 3)
    expected = [step >= 800 or step >= 0 and step % 2 == 0 for step in steps]
    assert (
        get_blocked_flags(
            spark, [("busy.test", step / 8 + 0.01) for step in steps], entries
        )
        == expected
    )


def test_empty_tables(spark):
    captures = spark.createDataFrame([("http://a.test", day(0), 7)], CAPTURES_SCHEMA)
    assert (
        url_lists.drop_blocked(
            captures, spark.createDataFrame([], ENTRIES_SCHEMA)
        ).collect()
        == captures.collect()
    )
    assert get_blocked_flags(spark, [], [("a.test", 0, "block")]) == []
