"""Personal data against plain Python, and terms that give it away. All names, numbers and addresses are made up for the tests."""

import re

import pytest
from pyspark.sql import functions as F

from songlens.llm import private_terms
from songlens.llm.private_terms import find_private, mask

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
TEXTS = [
    None, "", "no data", "a@b.c_d@e.f and é\U0001F600 x.y+z@mail-1.example.org.", "@a.b a@b a@b. a@.c a@b..c", "x" * 50_000 + "@", "a@b" + ".c" * 20_000, "7" * 100_000,
    "1.2.3.4.5.6.7.8 256.1.1.1 0.0.0.0 00255.1.1.001 1.2.3 999.1.2.3.4", "4111 1111 1111 1111, 4111-1111-1111-1112; 41111111111111110 6 79927398713",
    "+1 (555) 010-9999 +12 +123456789012345 +1234567890123456 ++49 30 1234567- +1 ((((((", "call +1 555 0100 or 10.0.0.1@host.example", "+4111 1111 1111 1111\n4111 1111 1111 1111 5",
]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or "") if len(text or "") < 30_000 or kind == "card" else ():
            digits = re.sub(r"[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else 0,
                    "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                found.append((kind, m.start(), m.end()))
    return found


@pytest.fixture(scope="module")
def people(spark):
    # Made up: "zorblax" stands only near one address, in changing company; "report" stands everywhere.
    rows = [(i, f"Item {chr(97 + i) * 4} from Zorblax in the report, zor@mail.example then {chr(98 + i) * 5} report.") for i in range(8)]
    rows += [(100 + i, f"Item {chr(97 + i) * 6} from the list, then in the report.") for i in range(20)]
    # Copies of one passage prove nothing about its words.
    rows += [(200 + i, "Quixotry near other@mail.example here.") for i in range(9)]
    return spark.createDataFrame(rows + [(None, rows[0][1]), (0, rows[0][1])], "doc_id long, text string").withColumn("found", F.lit("extra"))


def test_personal_data_matches_plain_python(spark):
    table = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.private] for r in find_private(table).collect()}
    for i, text in enumerate(TEXTS):
        if text is None or len(text) < 30_000 or set(text) == {"7"}:
            assert found[i] == plain_spans(text), text
    assert found[5] == [] and found[6] == [("email", 0, 40_003)]


def test_terms_that_stand_only_near_an_entity_are_masked(people):
    rows = people.join(find_private(people), "doc_id").where("doc_id < 300")
    texts = {r.doc_id: r.masked for r in rows.select("doc_id", mask(F.col("text"), F.col("private")).alias("masked")).collect()}
    assert texts[3] == "Item dddd from [term] in the report, [email] then eeeee report."
    assert texts[101] == "Item bbbbbb from the list, then in the report." and texts[205] == "Quixotry near [email] here."


def test_every_row_has_its_own_result(spark, people):
    found = find_private(people)
    assert found.count() == people.count() and found.where("doc_id IS NULL").first().private == found.where("doc_id = 0").first().private
    assert find_private(people.where("false")).count() == 0


def test_masks_generalise_and_keep_the_first_of_overlapping_spans(spark):
    rows = spark.createDataFrame([("é Ann met bob@x.example", [("term", 2, 5, "generalise"), ("email", 10, 23, "remove"), ("ip", 12, 20, "remove"), ("term", 6, 9, "generalise")]), (None, [])],
                                 f"text string, private array<{private_terms.SPAN}>")
    assert [r[0] for r in rows.select(mask(F.col("text"), F.col("private"))).collect()] == ["é [name] [word] [email]", None]
