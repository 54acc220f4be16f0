"""Exact and near duplicates, and repeated passages, against brute force."""

from __future__ import annotations

import os
import random
import re

import duckdb

from freshet.llm.components import connected_components
from freshet.llm.exact_duplicates import EXACT_DUPLICATES_SQL, exact_duplicate_documents, exact_duplicates
from freshet.llm.near_duplicates import meetings, near_duplicates
from freshet.llm.repeated_lines import drop_repeated_lines

ODD = [None, "", "   \n\t ", "one", "one", "one two three four", "a b c d e", "A B C D E", "é ü 中 x y z", "a\0b c d e f"]


def test_exact_duplicates_equal_sql(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{root}/documents.parquet')")
    found = sorted(tuple(r) for r in exact_duplicate_documents(spark, root).collect())
    assert found == sorted(con.execute(EXACT_DUPLICATES_SQL).fetchall())


def test_exact_duplicates_keep_the_largest_id(docs_of, clashing):
    docs = clashing(docs_of(ODD)).drop("keep_id")
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()}
    assert found[0] == (1, 2, False) and found[1] == (1, 2, True)
    assert found[3] == (4, 2, False) and found[4] == (4, 2, True)
    assert found[6] == (6, 1, True)


def test_exact_duplicates_without_ids_and_rows(docs_of):
    found = exact_duplicates(docs_of([(None, "a"), (None, "a"), (None, "b"), (7, "b"), (7, "b")])).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in found) == [
        (0, 0, 2, True), (0, 0, 2, True), (0, 7, 3, False), (7, 7, 3, True), (7, 7, 3, True)]
    assert exact_duplicates(docs_of([])).count() == 0


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_force(texts):
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


def made_up_copies():
    """Texts of random words, each with copies in which some words are replaced."""
    rng = random.Random(5)
    texts = list(ODD)
    for _ in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([8, 60, 200]))]
        for edits in (0, 0, 1, 2, 3, 5, 8):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"v{rng.randrange(5000)}"
            texts.append(" ".join(copy))
    texts.append("long " * 20 + " ".join(f"x{i}" for i in range(60_000)))
    return texts


def test_near_duplicates_equal_brute_force(docs_of, clashing):
    texts = made_up_copies()
    expected = groups_by_force(texts)
    found = near_duplicates(clashing(docs_of(texts))).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_duplicates_in_cells_of_several_blocks(docs_of):
    texts = made_up_copies()
    found = near_duplicates(docs_of(texts), cell_rows=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_force(texts)


def test_copies_between_blocks_grow_in_proportion(spark):
    def sent(n, visitors):
        rows = spark.range(1, n + 1).selectExpr("0L hub", "id", f"{n} div 50 blocks", f"cast(id % ({n} div 50) as int) block",
                                                f"id > {visitors} near_hub")
        return meetings(rows, 50).count()

    assert sent(1000, 0) == sent(4000, 0) == 0
    assert sent(1000, 3) == 1000 + 3 * 19 and sent(4000, 3) == 4000 + 3 * 79


def test_only_sets_of_cells_of_several_blocks_are_compared_again(docs_of, monkeypatch):
    plans = []

    def components(links):
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return connected_components(links)

    monkeypatch.setattr("freshet.llm.near_duplicates.connected_components", components)
    near_duplicates(docs_of(made_up_copies()[:30])).collect()
    sets = [line for line in plans[0].splitlines() if "FileScan" in line and "shingles" in line]
    assert sets and all("EqualTo(is_split,true)" in line for line in sets)


def mirrored_words():
    """Two words of 1,024 letters, alike but for two letters that change places, that simple polynomials take for equal."""
    order = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
    return order, order.translate(str.maketrans("ab", "ba"))


def test_mirrored_words_are_not_near_duplicates(docs_of):
    one, other = mirrored_words()
    assert all(r.kept for r in near_duplicates(docs_of([f"{one} x y z", f"{other} x y z"])).collect())


def test_near_duplicates_without_ids_and_rows(docs_of):
    text = "a b c d e f g"
    found = near_duplicates(docs_of([(None, text), (4, text), (4, text), (9, text)])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found if r.doc_id) == [
        (4, 4, True), (4, 4, True), (9, 4, False)]
    assert [r.kept for r in found if r.doc_id is None] == [True]
    assert near_duplicates(docs_of([])).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 150)] + [(200, 200)]
    random.Random(1).shuffle(links)
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 if i < 100 else 100 if i < 200 else 200 for link in links for i in link}


def test_links_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    links = spark.createDataFrame([(1, 2), (2, 3), (4, 4)], "a long, b long").mapInArrow(counted, "a long, b long")
    assert {r.id: r.component for r in connected_components(links).collect()} == {1: 1, 2: 1, 3: 1, 4: 4}
    assert computed.value == 3


def without_repeats(texts):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        if text is None:
            out[i] = None
            continue
        lines, covered = text.split("\n"), set()
        for at in range(max(1, len(lines) - 2)):
            window = tuple(lines[at:at + 3])
            if "".join(window).strip():
                if window in seen:
                    covered |= {at, at + 1, at + 2}
                seen.add(window)
        out[i] = "\n".join(x for at, x in enumerate(lines) if at not in covered)
    return out


def test_repeated_lines_equal_brute_force(docs_of, clashing):
    rng = random.Random(3)
    texts = [None, "", "\n\n\n\n", "a\na\na\na\na", "x\ny", "x\ny\nz", "w\nx\ny\nz\n", "p\r\n\r\n\r\n\r\nq",
              "r\r\n\r\n\r\n\r\ns"]
    texts += ["\n".join(rng.choice("abcd") for _ in range(rng.randrange(12))) for _ in range(60)]
    found = drop_repeated_lines(clashing(docs_of(texts))).collect()
    assert {r.doc_id: r.text for r in found} == without_repeats(texts)
    for r in found:
        kept = 0 if r.text is None else len(r.text.split("\n"))
        assert sum(s.end - s.start for s in r.removed) in (r.n_lines - kept, r.n_lines - kept + 1)


def test_repeated_texts_of_one_or_two_lines_are_removed(docs_of):
    found = drop_repeated_lines(docs_of(["one line", "two\nlines", "one line", "two\nlines", "two", " ", " "])).collect()
    assert [(r.text, [tuple(x) for x in r.removed]) for r in sorted(found)] == [
        ("one line", []), ("two\nlines", []), ("", [(0, 1)]), ("", [(0, 2)]), ("two", []), (" ", []), (" ", [])]


def test_repeated_lines_without_ids_and_rows(docs_of):
    found = drop_repeated_lines(docs_of([(None, "a\nb\nc"), (None, "a\nb\nc"), (1, "a\nb\nc"), (2, "a\nb\nc")])).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == [(0, "a\nb\nc"), (0, "a\nb\nc"), (1, "a\nb\nc"), (2, "")]
    assert drop_repeated_lines(docs_of([])).count() == 0
