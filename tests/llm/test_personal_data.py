"""All identifiers here are made up for the tests."""

import re
import time

from hypothesis import given
from hypothesis import strategies as st

from tributary.llm.personal_data import find_personal_data, well_formed


def luhn(digits: str) -> bool:
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def by_pattern(text: str) -> list[tuple[int, int, int]]:
    """The rules as plain patterns."""
    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(n) < 256 for n in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        found += [(2, *m.span())] if 13 <= len(digits) <= 19 and luhn(digits) else []
    return found + [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


@given(st.text("a1.@-+ 20(é%,", max_size=40))
def test_seeds_equal_plain_patterns(text):
    assert well_formed(text) == by_pattern(text)


def test_card_and_phone():
    text = "é 4111 1111 1111 1111, +1 (487) 555-7209; 4111 1111 1111 1112; 999.1.1.1"
    assert well_formed(text) == by_pattern(text) == [(2, 2, 21), (3, 23, 40)]


def test_long_runs_take_linear_time():
    start = time.monotonic()
    for run in ("a", "1", "1.", "a@", "@", "1 ", "+1 ", "(", "[at"):
        well_formed(run * 100_000)
    assert time.monotonic() - start < 10


def spans(frame):
    return {r.id: (r.body, [tuple(s) for s in r.seeds], [tuple(s) for s in r.found]) for r in frame.collect()}


def test_surroundings_reveal_unseen_identifiers(spark):
    fillers = ["red", "green", "blue", "low", "high", "old", "new", "big", "tiny", "odd", "even", "warm"]
    rows = [(i, f"{fillers[i % 12]} {fillers[i // 2 % 12]} call me at +1 (487) 555-72{i:02d} {fillers[i // 3 % 12]}") for i in range(30)]
    rows += [(100, "please call me at 0487 5557 999 today"), (101, "0487 5557 999"), (102, "order 77665544 was sent"), (103, "call me at jo@local")]
    rows += [(200 + i, f"mail : user{i}@mail.example.com {fillers[i]}") for i in range(12)] + [(300, "mail : jane(at)mail.example.com")]
    rows += [(400, None), (401, "")]
    docs = spark.createDataFrame([(i, text, 1, "x") for i, text in rows], "id long, body string, kind int, content string")
    result = find_personal_data(docs, "id", "body").join(docs.select("id", "body"), "id")
    found = {i: [(kind, text[start:end]) for kind, start, end in more] for i, (text, _, more) in spans(result).items() if more}
    assert found == {100: [(3, "0487 5557 999")], 101: [(3, "0487 5557 999")], 300: [(0, "jane(at)mail.example.com")]}
    assert all(seeds == well_formed(text or "") for text, seeds, _ in spans(result).values())


def test_copies_of_one_text_prove_nothing(spark):
    rows = [(i, "ticket +1 (487) 555-7209 closed") for i in range(50)] + [(99, "ticket 9988776655 closed")]
    result = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert result.where("size(found) > 0").count() == 0 and result.count() == 51


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
