"""Boilerplate lines against exact counts of the sites of every line."""

from collections import defaultdict

from dukaflow.llm import line_dedup

#: Made up for the test.
NOTICE, RARE = "All rights reserved here.", "Seen on a few sites."


def brute_force(rows, min_sites):
    sites, keeper = defaultdict(set), {}
    for doc_id, text, source in rows:
        for line in (text or "").split("\n"):
            if key := line.strip(" ").lower():
                sites[key].add(source or "")
                keeper[key] = min(keeper.get(key, doc_id), doc_id)
    out = []
    for doc_id, text, _ in rows:
        keep = [
            x
            for x in (text or "").split("\n")
            if len(sites[x.strip(" ").lower()]) < min_sites or keeper[x.strip(" ").lower()] == doc_id
        ]
        out.append((doc_id, None if text is None else "\n".join(keep)))
    return out


def test_equal_to_exact_counts(spark):
    rows = [(n, f"Own text {n}.\n\n{NOTICE.upper() if n % 2 else NOTICE} \nmore {n}", f"s{n % 12}") for n in range(60)]
    rows += [(100 + n, f"{RARE}\n{RARE}\nbody {n}", f"s{n % 9}") for n in range(30)]
    rows += [(200 + n, f"Ten sites\nbody {n}", f"s{n % 10}") for n in range(20)]
    rows += [(300, None, "s1"), (301, "", None), (302, NOTICE, None), (303, "x" * 50_000, "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = line_dedup.without_boilerplate(docs)
    assert got.columns == ["doc_id", "text", "source", "lines_removed"]
    assert sorted((r.doc_id, r.text) for r in got.collect()) == sorted(brute_force(rows, 10))


def test_long_passages_on_few_sites(spark):
    """One site holds most of the documents."""
    three, two = (" ".join(f"{name}{n}" for n in range(51)) for name in ("three", "two"))
    short = three.rpartition(" ")[0]
    rows = [(n, f"{three}\n{short}\nbody {n}", f"s{max(0, n - 27)}") for n in range(30)]
    rows += [(100 + n, f"{two}\nbody {n}", f"s{n % 2}") for n in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_dedup.without_boilerplate(docs).collect()}
    assert got == {n: text.removeprefix(f"{three}\n") if 0 < n < 100 else text for n, text, _ in rows}


def test_repeated_ids_and_clashing_columns(spark):
    rows = [(1, NOTICE, f"s{n}", n, 0, "a", "c") for n in range(12)] + [(None, f"x\n{NOTICE}", "s1", 5, 0, "b", "d")]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string, n_chars long, lines_removed int, line string, kept_lines string"
    )
    got = line_dedup.without_boilerplate(docs).collect()
    assert sorted(r.text for r in got) == [NOTICE] * 12 + ["x"]
    assert {(r.n_chars, r.lines_removed, r.line, r.kept_lines) for r in got if r.doc_id is None} == {(1, 1, "b", "d")}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert line_dedup.without_boilerplate(docs).count() == 0
