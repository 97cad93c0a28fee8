"""Each stage of the corpus pipeline on small rows with repeated rows and clashing column names."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, language string, secrets string, spans string, digest string, share long"
#: Words of two invented languages.
NORTH, SOUTH = "skjol varda hrim fjall brunn torv kvist lund".split(), "caliza morena tierno vuelta dorado ligera sombra cauce".split()


def words(seed, n, vocabulary=NORTH):
    return " ".join(random.Random(seed).choices(vocabulary, k=n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "s", len(t or ""), "l", "x", "y", "d", 1) for i, t, lang in rows], COLUMNS)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, words(100, 30))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def kept(df):
    assert df.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    return sorted((r.doc_id, r.text, r.n_chars) for r in df.collect())


def rows_of(rows):
    return sorted((i, t, len(t)) for i, t, _ in rows)


def test_language_drops_what_it_cannot_tell(spark, root):
    good = [(i, words(i, 60, NORTH if i % 2 else SOUTH), "north" if i % 2 else "south") for i in range(40)]
    docs = table(spark, good + good[:1] + [(90, None, "north"), (91, "12 ½", None)])
    assert kept(corpus_pipeline.language(spark, docs, root)) == rows_of(good + good[:1])


def test_near_duplicates_keep_the_first_of_each_group(spark, root):
    good = [(i, words(i, 80), "n") for i in range(1, 9)]
    docs = table(spark, good + [(20 + i, t, "n") for i, t, _ in good])
    assert kept(corpus_pipeline.near_duplicates(spark, docs, root)) == rows_of(good)


def test_benchmark_passages_go_and_repeated_rows_stay(spark, root):
    passage, clean = " ".join(words(100, 30).split()[3:20]), words(5, 50, SOUTH)
    docs = table(spark, [(1, clean, "s"), (1, clean, "s"), (2, f"{clean} {passage}. {clean}", "s"), (2, f"{clean} {passage}", "s"), (3, "", "s")])
    want = [(1, clean, "s"), (1, clean, "s"), (2, f"{clean}. {clean}", "s"), (2, clean, "s"), (3, "", "s")]
    assert kept(corpus_pipeline.benchmark(spark, docs, root)) == rows_of(want)


def test_secrets_are_replaced(spark, root):
    # The credential is made up for this test.
    docs = table(spark, [(1, "use q7RtZ2vLx9KpW4mBn8CyD1sJ now", "n"), (2, "nothing here", "n"), (2, "nothing here", "n")])
    want = [(1, "use [secret] now", "n"), (2, "nothing here", "n"), (2, "nothing here", "n")]
    assert kept(corpus_pipeline.secret_marks(spark, docs, root)) == rows_of(want)


def test_packing_places_every_document(spark, root):
    docs = table(spark, [(1, words(1, 90), "n"), (2, "", "n"), (2, "", "n")])
    pieces = corpus_pipeline.pack(spark, docs, root).collect()
    assert sorted({(r.doc_id, r.doc_tokens > 1) for r in pieces}) == [(1, True), (2, False)] and sum(r.doc_id == 2 for r in pieces) == 2
