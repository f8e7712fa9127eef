"""Secrets and personal data: the fixed forms against Python's own expressions, the added spans by example. All credentials and persons are made up."""

import random
import re

from pyspark.sql import functions as F

from shelfcast.llm.credentials import find_credentials
from shelfcast.llm.personal_data import find_personal_data
from shelfcast.llm.spans import overlapping

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def digits(text):
    return re.sub("[^0-9]", "", text)


def luhn(number):
    return sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(number))) % 10 == 0


def secrets(text):
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def personal(text):
    found = [(m.start(), 0, m.end(), "email") for m in EMAIL.finditer(text)]
    found += [(m.start(), 1, m.end(), "ip") for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end(), "card") for m in CARD.finditer(text) if 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    return sorted(found + [(m.start(), 3, m.end(), "phone") for m in PHONE.finditer(text) if 10 <= len(digits(m[0])) <= 15])


def texts(parts, seed):
    rng = random.Random(seed)
    made = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 25))) for _ in range(400)]
    return [*enumerate(made), (500, None), (501, ""), (502, parts[0] * 3000), (503, made[0]), (503, made[0]), (None, made[1])]


def compare(found, rows, expected):
    got = sorted(((r.doc_id, [tuple(s) for s in r.base]) for r in found), key=str)
    assert got == sorted(((i, expected(t or "")) for i, t in rows), key=str)
    assert all({tuple(s) for s in r.base} <= {tuple(s) for s in r.spans} for r in found)


def test_fixed_forms_of_secrets(table):
    rows = texts(["token", "Secret", "API_key", "apikey", "=", ": ", "'", '"', " ", "x1y2z3w4", "abcdef0123456789", "AKIA", "ABCD1234", "é😀", "\n", "passwd"], 1)
    compare(find_credentials(table(rows)).collect(), rows, secrets)
    assert find_credentials(table([])).count() == 0


def test_loose_parts_count_only_together(table):
    account, opaque, endpoint = "user=robot7", "Ab1" + "cD2e" * 9 + "x", "https://db.example.org"
    rows = [(1, account), (2, opaque), (3, endpoint), (4, f"{account} {opaque} {endpoint}"), (5, f"{account}{' .' * 300}{opaque}"), (6, f"{account} {endpoint}")]
    got = {r.doc_id: [s.kind for s in r.spans] for r in find_credentials(table(rows)).collect()}
    assert got == {1: [], 2: [], 3: [], 4: ["account", "opaque", "endpoint"], 5: [], 6: []}


def test_fixed_forms_of_personal_data(table):
    rows = texts(["1.2.3.4", "255.", "256", ".", "+", "49 30", "(0)", "-", " ", "4111 1111 1111 1111", "0000", "12", "me", "@", "example.org", "a-b.", "é😀", "\n"], 2)
    compare(find_personal_data(table(rows)).collect(), rows, personal)
    assert find_personal_data(table([])).count() == 0


def test_trees_add_numbers_like_the_confirmed_ones(table):
    rng = random.Random(4)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    rows = [(i, f"call phone +{rng.randint(1, 9)} {number(3)} {number(3)} {number(4)} today") for i in range(400)]
    rows += [(i, f"section {number(1)}.{number(1)} - {number(4)} of the report") for i in range(400, 800)]
    rows += [(i, f"call phone {rng.randint(1, 9)} {number(3)} {number(3)} {number(4)} today") for i in range(800, 808)]
    got = {r.doc_id: len(r.spans) - len(r.base) for r in find_personal_data(table(rows)).collect()}
    assert sum(got[i] for i in range(800, 808)) >= 6 and sum(got[i] for i in range(400, 800)) <= 20


def test_trees_judge_candidates_of_small_tables(table):
    rows = [(1, "call phone 1 212 555 0147 today"), (2, "section 4.2 - 1987 of the report"), (3, "nothing")]
    got = {r.doc_id: [s.kind for s in r.spans] for r in find_personal_data(table(rows)).collect()}
    assert got == {1: ["number"], 2: [], 3: []}


def test_rare_sort_of_candidates_is_learned_from(table):
    rng = random.Random(5)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    rows = [(i, " ".join(f"section {number(1)}.{number(1)} - {number(4)} of" for _ in range(60))) for i in range(500)]
    rows += [(i, f"call phone +{rng.randint(1, 9)} {number(3)} {number(3)} {number(4)} today") for i in range(500, 530)]
    rows += [(i, f"call phone {rng.randint(1, 9)} {number(3)} {number(3)} {number(4)} today") for i in range(530, 531)]
    got = {r.doc_id: len(r.spans) - len(r.base) for r in find_personal_data(table(rows)).collect()}
    assert got[530] == 1 and sum(got[i] for i in range(500)) == 0


def test_a_text_is_judged_alike_in_every_table(table):
    texts = ["call phone 1 212 555 0147 today", "write to jane (at) example (dot) com", "see you (at) home. then 12"]
    crowd = [f"call phone 1 {200 + i} 555 {1000 + i} today" for i in range(60)] + [f"ask bob{i}@example.org" for i in range(60)]
    crowd += [f"contact ann{i} (at) example (dot) org" for i in range(60)]
    alone = {r.doc_id: [s.kind for s in r.spans] for r in find_personal_data(table(list(enumerate(texts)))).collect()}
    among = {r.doc_id: [s.kind for s in r.spans] for r in find_personal_data(table(list(enumerate(texts + crowd)))).collect()}
    assert alone == {0: ["number"], 1: ["written"], 2: []} == {i: among[i] for i in alone}
    assert all(len(among[i]) == 1 for i in range(3, len(among)))


def test_a_text_of_very_many_matches(table):
    text = "1.2.3.4 é 212 555 0147 " * 100_000
    found = find_personal_data(table([(1, text)])).select(F.size("base").alias("n"), F.element_at("base", -1).alias("last")).first()
    assert found.n == 100_000 and found.last.start == len(text) - 23


def test_overlaps_match_a_plain_check(spark):
    rng = random.Random(6)

    def cuts():
        places = sorted(rng.sample(range(60), 2 * rng.randint(0, 8)))
        return list(zip(places[::2], places[1::2]))

    rows = [(i, cuts(), sorted(cuts() + cuts())) for i in range(200)]
    kind = "array<struct<start:int,end:int>>"
    frame = spark.createDataFrame(rows, f"i int, a {kind}, b {kind}")
    for r, (_, a, b) in zip(frame.select("i", overlapping(F.col("a"), F.col("b")).alias("o")).orderBy("i").collect(), rows):
        assert [(tuple(x.span), x.overlaps) for x in r.o] == [(s, any(s[0] < e and f < s[1] for f, e in b)) for s in a]
