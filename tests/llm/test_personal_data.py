import hashlib
import random
import re

from clicksift.llm import personal_data as pd

SCHEMA = "spans string, doc_id long, text string"


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def plain_patterns(text):
    """The same kinds by one search each over the whole text."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(n) <= 255 for n in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, valid) in rules.items() for m in re.finditer(pattern, text) if valid(m)]


def test_patterns_equal_a_plain_search():
    rnd = random.Random(1)
    pieces = ["@", ".", "a", "Z9", "-", "+", " ", "é", "1", "23", "4242 4242 4242 4242", "4111-1111-1111-1111", "192.168.0.1", "+49 (30) 123.456-78", "x@y.org", "_", "%", "(", "\n", "٣", "0000.1.2.3"]
    texts = ["".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 25))) for _ in range(20_000)]
    for text in texts:
        assert pd.pattern_spans(text) == plain_patterns(text), text


def test_credentials_are_learned_and_pattern_matches_stay(spark):
    """All addresses, numbers and credentials here are made up for the test."""
    rnd = random.Random(2)
    code = lambda n: "".join(rnd.choice("0123456789abcdef") for _ in range(n))
    rows = []
    for i in range(300):
        secret = [f'token = "{code(40)}"', f"password={code(18)}", f"AKIA{code(16).upper()}"][i % 3] if i % 2 else "chapter12 of route-66b"
        rows.append(("", i, f"Some words é {secret} and bob.{i}@mail.example.com in 1987-2001"))
    rows += [(None, 900, None), ("", 901, ""), ("", None, "7" * 5_000), ("", 902, "@" * 20_000 + "a" * 5_000)]
    found = pd.personal_data(spark.createDataFrame(rows, SCHEMA).repartition(3))
    texts = {r[1]: r[2] or "" for r in rows}
    for r in found.collect():
        spans = [tuple(s) for s in r.spans]
        assert [s for s in spans if s[0] != pd.SECRET] == plain_patterns(texts[r.doc_id])
        secrets = [texts[r.doc_id][a:b] for kind, a, b in spans if kind == pd.SECRET]
        expected = re.findall(r'(?<=")[0-9a-f]{40}|(?<=password=)[0-9a-f]{18}|AKIA\w{16}', texts[r.doc_id])
        assert secrets == expected, texts[r.doc_id]
    assert found.count() == len(rows)
    assert pd.personal_data(spark.createDataFrame([], SCHEMA)).count() == 0


def test_query_over_a_table_folder(spark, small_dir):
    found = {r.doc_id: r for r in pd.document_personal_data(spark, small_dir).collect()}
    for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect():
        spans, r = plain_patterns(row.text or ""), found[row.doc_id]
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest() and set(filter(None, joined.split(","))) <= set(r.spans.split(","))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in spans) for k in pd.KINDS]
