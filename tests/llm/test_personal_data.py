import hashlib
import math
import random
import re
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from lakecheck.llm.personal_data import KINDS, entities, personal_data, personal_data_report, redacted

from .texts import corpus, odd_rows, sentence

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def _holds(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == 1:
        return all(int(part) <= 255 for part in value.split("."))
    if kind == 2:
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == 0 or 9 <= len(digits) <= 15


def _plain(text):
    return sorted((m.start(), k, m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if _holds(k, m.group()))


@settings(max_examples=1_500, deadline=None)
@given(st.text(alphabet="a9.@-+ (1%_é4", max_size=60))
def test_entities_equal_those_of_the_plain_patterns(text):
    assert entities(text) == _plain(text)


def test_long_runs_take_no_time():
    for text in ("a" * 200_000, "1" * 200_000, "1." * 100_000, "+1" + " " * 200_000, "a@" * 100_000, "1 " * 100_000):
        entities(text)


def _spans(spark, texts):
    docs = corpus(spark, texts)
    found = personal_data(spark, docs)
    marked = {r.doc_id: [(texts[r.doc_id][s.begin : s.end], KINDS[s.kind]) for s in r.spans] for r in found.collect()}
    return marked, {r.doc_id: r.text for r in redacted(docs, found).collect()}


def test_words_that_give_an_entity_away_are_marked(spark):
    # Made-up people: one name always stands next to one address, common words stand everywhere.
    texts = {i: f"{sentence(i, 20)} the team of Zorblatt wrote zb@mail.example about {sentence(i + 50, 20)}" for i in range(6)}
    texts |= {i: f"{sentence(i, 20)} the team of others wrote about {sentence(i + 50, 20)}" for i in range(10, 60)}
    marked, clean = _spans(spark, texts)
    for i in range(6):
        assert ("Zorblatt", "term") in marked[i] and ("zb@mail.example", "email") in marked[i]
        assert not {"the", "team", "of", "wrote", "about"} & {text for text, _ in marked[i]}
        assert "the team of [TERM] wrote [EMAIL] about" in clean[i]
    assert all(not marked[i] and clean[i] == texts[i] for i in range(10, 60))


def test_a_unique_name_beside_a_unique_address_is_marked(spark):
    # A made-up person whom a single text names; all other words are common ones.
    common = sentence(1, 30)
    texts = {i: common for i in range(20)} | {50: f"{common} Zorblatt zb@mail.example {common}"}
    marked, clean = _spans(spark, texts)
    assert marked.pop(50) == [("Zorblatt", "term"), ("zb@mail.example", "email")]
    assert clean[50] == f"{common} [TERM] [EMAIL] {common}"
    assert not any(marked.values())


def test_terms_equal_those_of_a_plain_count(spark):
    rng, texts = random.Random(5), {}
    for i in range(150):
        own = [f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(40)]
        for _ in range(i % 3):
            person = rng.randrange(25)
            at = rng.randrange(len(own))
            own[at:at] = [f"name{person}", f"p{person}@mail.example"]
        texts[i] = " ".join(own)

    near, holds, has = defaultdict(set), defaultdict(set), defaultdict(set)
    for i, text in texts.items():
        own = text.split()
        for j, word in enumerate(own):
            holds[word].add(i)
            if "@" in word:
                has[word].add(i)
                for other in own[max(0, j - 10) : j + 11]:
                    near[word, other].add(i)

    def reveals(entity, word):
        missing = math.log2((len(holds[word]) + 0.5) / len(near[entity, word]))
        return missing <= 1 and math.log2(len(texts) / len(has[entity])) - missing >= 2

    expected = {}
    for i, text in texts.items():
        own = text.split()
        expected[i] = [
            (word, "email" if "@" in word else "term")
            for j, word in enumerate(own)
            if "@" in word or any("@" in e and reveals(e, word) for e in own[max(0, j - 10) : j + 11])
        ]
    marked, _ = _spans(spark, texts)
    assert marked == expected
    assert sum(kind == "term" for found in marked.values() for _, kind in found) > 20


def test_odd_rows(spark):
    docs = odd_rows(spark).selectExpr("*", "1 as spans", "2 as text_key", "3 as word")
    found = personal_data(spark, docs)
    assert [r.spans for r in found.collect()] == [[]] * docs.count()
    assert redacted(docs, found).count() == docs.count()
    assert personal_data(spark, docs.limit(0)).count() == 0


def test_report_counts_each_kind(spark, tmp_path):
    # Made-up addresses and numbers.
    texts = {
        1: "write to a@mail.example or b@mail.example",
        2: "from 10.0.0.1 and 10.0.0.2, then 10.0.0.3",
        3: "paid by 4111 1111 1111 1111, call +1 (555) 010-0199 or +1 (555) 010-0198, see 10.0.0.1",
        4: "nothing here",
        5: None,
    }
    corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in personal_data_report(spark, str(tmp_path)).collect()}
    for i, text in texts.items():
        base = _plain(text or "")
        counts = [sum(kind == k for _, kind, _ in base) for k in range(4)]
        assert [found[i].n_email, found[i].n_ip, found[i].n_card, found[i].n_phone] == counts
        assert found[i].base_sha256 == hashlib.sha256(",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in base).encode()).hexdigest()
    assert (found[1].n_email, found[2].n_ip, found[3].n_card, found[3].n_phone) == (2, 3, 1, 2)
